"""DuckDB statements stating the graph reports' results over the raw tables.

They are independent checks: iterative algorithms are written out round by
round (PageRank, label propagation, path relaxation) or as a recursive CTE
(hop distance), with the same fixed rules as the Spark jobs.
"""

from __future__ import annotations

from bridgeflow.operators.curated import CURATED_CTE
from bridgeflow.operators.messages import FIRST_EXECUTION_CTE
from bridgeflow.operators.pricing import VALUED_CTE

_ADDRESS_EDGES = """,
pairs AS (SELECT sender_key AS src, lower(trim(recipient)) AS dst FROM valid WHERE recipient IS NOT NULL),
directed AS (SELECT src, dst, count(*) AS n FROM pairs WHERE src <> dst GROUP BY 1, 2),
und AS (SELECT least(src, dst) AS a, greatest(src, dst) AS b, count(*) AS w FROM pairs WHERE src <> dst GROUP BY 1, 2),
bd AS (SELECT a AS u, b AS v, w FROM und UNION ALL SELECT b, a, w FROM und),
deg AS (SELECT u AS node, count(*) AS degree FROM bd GROUP BY u)
"""

ADDRESS_DEGREE_DISTRIBUTION_SQL = "WITH " + CURATED_CTE + _ADDRESS_EDGES + """
SELECT degree, count(*) AS nodes FROM deg GROUP BY degree
"""

ADDRESS_TRIANGLES_SQL = "WITH " + CURATED_CTE + _ADDRESS_EDGES + """,
tri AS (SELECT e1.a AS x, e1.b AS y, e2.b AS z
        FROM und e1 JOIN und e2 ON e1.a = e2.a AND e1.b < e2.b
        JOIN und e3 ON e3.a = e1.b AND e3.b = e2.b),
corners AS (SELECT x AS node FROM tri UNION ALL SELECT y FROM tri UNION ALL SELECT z FROM tri),
t AS (SELECT node, count(*) AS triangles FROM corners GROUP BY node)
SELECT deg.node AS address, degree, coalesce(triangles, 0) AS triangles,
       CASE WHEN degree >= 2 THEN 2.0 * coalesce(triangles, 0) / (degree * (degree - 1)) END AS clustering
FROM deg LEFT JOIN t USING (node)
"""


def _pagerank_rounds(edges_cte: str, rounds: int = 20, damping: float = 0.85) -> str:
    """CTEs pr_e, pr_nodes, pr_n, r0..r<rounds> for weighted PageRank over ``edges_cte`` (src, dst, n)."""
    parts = [f"""
pr_out AS (SELECT src, sum(n) AS o FROM {edges_cte} GROUP BY src),
pr_e AS (SELECT e.src, e.dst, e.n / o.o AS p FROM {edges_cte} e JOIN pr_out o USING (src)),
pr_nodes AS (SELECT DISTINCT node FROM (SELECT src AS node FROM {edges_cte} UNION ALL SELECT dst FROM {edges_cte})),
pr_n AS (SELECT count(*)::DOUBLE AS n FROM pr_nodes),
pr_dang AS (SELECT node FROM pr_nodes WHERE node NOT IN (SELECT src FROM pr_out)),
r0 AS MATERIALIZED (SELECT node, 1.0 / (SELECT n FROM pr_n) AS rank FROM pr_nodes)"""]
    for i in range(1, rounds + 1):
        parts.append(f"""
r{i} AS MATERIALIZED (
  SELECT nd.node, {1 - damping!r} / pr_n.n + {damping!r} * (coalesce(c.s, 0) + dm.d / pr_n.n) AS rank
  FROM pr_nodes nd CROSS JOIN pr_n
  CROSS JOIN (SELECT coalesce(sum(rank), 0) AS d FROM r{i - 1} WHERE node IN (SELECT node FROM pr_dang)) dm
  LEFT JOIN (SELECT e.dst AS node, sum(r.rank * e.p) AS s FROM pr_e e JOIN r{i - 1} r ON r.node = e.src
             GROUP BY e.dst) c ON c.node = nd.node)""")
    return ",".join(parts)


_CHAIN_EDGES = """,
flows AS (SELECT source_chain_id AS src, destination_chain_id AS dst, count(*) AS n FROM valued
          WHERE source_chain_id <> destination_chain_id GROUP BY 1, 2),
"""

CHAIN_PAGERANK_SQL = ("WITH " + CURATED_CTE + "," + VALUED_CTE + _CHAIN_EDGES + _pagerank_rounds("flows")
                      + "\nSELECT node AS chain_id, rank FROM r20\n")

ADDRESS_PAGERANK_SQL = ("WITH " + CURATED_CTE + _ADDRESS_EDGES + "," + _pagerank_rounds("directed")
                        + "\nSELECT node AS address, rank FROM r20\n")

ADDRESS_HOPS_SQL = "WITH RECURSIVE " + CURATED_CTE + _ADDRESS_EDGES + """,
seed AS (SELECT sender_key AS node FROM valid GROUP BY sender_key ORDER BY count(*) DESC, sender_key LIMIT 1),
bfs(node, hops) AS (
  SELECT node, 0 FROM seed
  UNION
  SELECT d.dst, b.hops + 1 FROM bfs b JOIN directed d ON d.src = b.node WHERE b.hops < 3)
SELECT node AS address, CAST(min(hops) AS INTEGER) AS hops FROM bfs GROUP BY node
"""


def _label_rounds(rounds: int = 10) -> str:
    parts = ["\nl0 AS MATERIALIZED (SELECT DISTINCT u AS node, u AS label FROM bd)"]
    for i in range(1, rounds + 1):
        parts.append(f"""
l{i} AS MATERIALIZED (
  SELECT node, label FROM (
    SELECT bd.v AS node, l.label, row_number() OVER (PARTITION BY bd.v ORDER BY sum(bd.w) DESC, l.label) AS rn
    FROM bd JOIN l{i - 1} l ON l.node = bd.u GROUP BY bd.v, l.label) WHERE rn = 1)""")
    return ",".join(parts)


ADDRESS_COMMUNITIES_SQL = "WITH " + CURATED_CTE + _ADDRESS_EDGES + "," + _label_rounds(10) + """
SELECT node AS address, label AS community, count(*) OVER (PARTITION BY label) AS community_size FROM l10
"""


def _path_rounds(rounds: int = 32) -> str:
    parts = ["\np0 AS MATERIALIZED (SELECT chain_id AS node, 0.0::DOUBLE AS cost, 0 AS hops "
             "FROM ev_aliases WHERE alias = 'aurelis')"]
    for i in range(1, rounds + 1):
        parts.append(f"""
p{i} AS MATERIALIZED (
  SELECT node, cost, hops FROM (
    SELECT *, row_number() OVER (PARTITION BY node ORDER BY cost, hops) AS rn FROM (
      SELECT node, cost, hops FROM p{i - 1}
      UNION ALL
      SELECT e.dst, p.cost + e.cost, p.hops + 1 FROM p{i - 1} p JOIN path_edges e ON e.src = p.node))
  WHERE rn = 1)""")
    return ",".join(parts)


FASTEST_MESSAGE_PATHS_SQL = "WITH " + FIRST_EXECUTION_CTE + """,
stats AS (SELECT source_chain_id, destination_chain_id,
                 quantile_cont(CASE WHEN executed_at IS NOT NULL THEN delay_seconds END, 0.5) AS p50
          FROM first_exec GROUP BY 1, 2),
path_edges AS (SELECT source_chain_id AS src, destination_chain_id AS dst, p50 AS cost FROM stats
               WHERE source_chain_id IS NOT NULL AND destination_chain_id IS NOT NULL
                 AND source_chain_id <> destination_chain_id AND p50 IS NOT NULL),""" + _path_rounds(32) + """
SELECT node AS chain_id, cost, CAST(hops AS INTEGER) AS hops FROM p32
"""

CHAIN_SCORECARD_SQL = ("WITH " + CURATED_CTE + "," + VALUED_CTE + "," + FIRST_EXECUTION_CTE + _CHAIN_EDGES
                       + _pagerank_rounds("flows") + """,
x AS (SELECT * FROM valued WHERE source_chain_id <> destination_chain_id),
net AS (SELECT chain_id, coalesce(sum(v) FILTER (WHERE inbound), 0) AS inflow_usd,
               coalesce(sum(v) FILTER (WHERE NOT inbound), 0) AS outflow_usd
        FROM (SELECT destination_chain_id AS chain_id, TRUE AS inbound, usd_value AS v FROM x
              UNION ALL SELECT source_chain_id, FALSE, usd_value FROM x) GROUP BY chain_id),
succ AS (SELECT source_chain_id AS chain_id, count(*) FILTER (WHERE status = 'executed') / count(*) AS success_rate
         FROM valid GROUP BY 1),
dl AS (SELECT destination_chain_id AS chain_id, quantile_cont(delay_seconds, 0.5) AS p50_delay_seconds
       FROM first_exec WHERE executed_at IS NOT NULL GROUP BY 1)
SELECT c.chain_id, c.chain_name, coalesce(inflow_usd, 0.0) AS inflow_usd, coalesce(outflow_usd, 0.0) AS outflow_usd,
       coalesce(inflow_usd, 0.0) - coalesce(outflow_usd, 0.0) AS net_usd, success_rate, r20.rank, p50_delay_seconds
FROM chains c LEFT JOIN net USING (chain_id) LEFT JOIN succ USING (chain_id)
LEFT JOIN r20 ON r20.node = c.chain_id LEFT JOIN dl USING (chain_id)
""")
