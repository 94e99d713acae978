"""Origin-destination flows between chains and the tables built on them.

Flows are one hash aggregation over valued transfers keyed by route; every
table below (matrix, shares, edges, net flow, chart shapes) works on that
aggregated table, whose size is bounded by chains x chains, not by the data.
Chain names come from the fixed chains table through size-checked broadcast
joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgeflow.functions.text import norm_key, safe_ratio
from bridgeflow.functions.timeparts import date_lit, in_time_range, month_start, week_start
from bridgeflow.operators.curated import CURATED_CTE as _CURATED_CTE
from bridgeflow.operators.pricing import VALUED_CTE as _VALUED_CTE
from bridgeflow.functions.constants import constant_table

ROUTE = ["source_chain_id", "destination_chain_id"]


def _usd_volume(name: str = "usd_volume"):
    return F.coalesce(F.sum("usd_value"), F.lit(0.0)).alias(name)


def route_flows(valued: DataFrame) -> DataFrame:
    """Transfers, successes, USD volume and distinct senders per directed route."""
    return valued.groupBy(*ROUTE).agg(
        F.count(F.lit(1)).alias("transfers"),
        F.count_if(F.col("status") == "executed").alias("successes"),
        _usd_volume(),
        F.count_distinct("sender_key").alias("senders"),
    )


def route_matrix(valued: DataFrame, chains: DataFrame) -> DataFrame:
    """USD volume per source chain split by the destination's ecosystem, zero-filled."""
    eco = chains.select(F.col("chain_id").alias("destination_chain_id"), "ecosystem")
    per = (valued.join(eco, "destination_chain_id", "left")
           .groupBy("source_chain_id").pivot("ecosystem", ["evm", "cosmos"])
           .agg(F.sum("usd_value")))
    all_src = chains.select(F.col("chain_id").alias("source_chain_id"))
    out = all_src.join(per, "source_chain_id", "left").select(
        "source_chain_id",
        F.coalesce("evm", F.lit(0.0)).alias("evm_usd"),
        F.coalesce("cosmos", F.lit(0.0)).alias("cosmos_usd"))
    return out.select("*", (F.col("evm_usd") + F.col("cosmos_usd")).alias("total_usd"))


def route_subtotals(valued: DataFrame, chains: DataFrame) -> DataFrame:
    """Rollup of transfers and USD volume over (ecosystem, source chain, token)."""
    eco = chains.select(F.col("chain_id").alias("source_chain_id"), "ecosystem")
    df = valued.join(eco, "source_chain_id", "left")
    return df.rollup("ecosystem", "source_chain_id", "symbol").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("transfers"),
        _usd_volume(),
    ).select(
        F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2).otherwise(3)
        .cast("int").alias("level"),
        "ecosystem", "source_chain_id", "symbol", "transfers", "usd_volume")


def enrich_flows(flows: DataFrame, chains: DataFrame) -> DataFrame:
    """Attach names, ecosystems and activity flags to both ends of every flow."""
    src = chains.select(F.col("chain_id").alias("source_chain_id"), F.col("chain_name").alias("source_name"),
                        F.col("ecosystem").alias("source_ecosystem"), F.col("is_active").alias("source_active"))
    dst = chains.select(F.col("chain_id").alias("destination_chain_id"),
                        F.col("chain_name").alias("destination_name"),
                        F.col("ecosystem").alias("destination_ecosystem"),
                        F.col("is_active").alias("destination_active"))
    return (flows.join(src, "source_chain_id", "left").join(dst, "destination_chain_id", "left")
            .select("source_chain_id", "destination_chain_id", "source_name", "source_ecosystem", "source_active",
                    "destination_name", "destination_ecosystem", "destination_active", "transfers", "usd_volume"))


def net_flow(valued: DataFrame) -> DataFrame:
    """Inflow, outflow, net USD and imbalance per chain, self-routes excluded.

    Both ends of each transfer are folded into one aggregation with a
    two-element explode, so the fact table is read and shuffled once.
    """
    cross = valued.where(F.col("source_chain_id") != F.col("destination_chain_id"))
    sides = cross.select(F.explode(F.array(
        F.struct(F.col("destination_chain_id").alias("chain_id"), F.lit(True).alias("inbound"), "usd_value"),
        F.struct(F.col("source_chain_id").alias("chain_id"), F.lit(False).alias("inbound"), "usd_value"),
    )).alias("s")).select("s.*")
    per = sides.groupBy("chain_id").agg(
        F.coalesce(F.sum(F.when(F.col("inbound"), F.col("usd_value"))), F.lit(0.0)).alias("inflow_usd"),
        F.coalesce(F.sum(F.when(~F.col("inbound"), F.col("usd_value"))), F.lit(0.0)).alias("outflow_usd"),
        F.count_if(F.col("inbound")).alias("in_transfers"),
        F.count_if(~F.col("inbound")).alias("out_transfers"),
    )
    net = F.col("inflow_usd") - F.col("outflow_usd")
    return per.select(
        "chain_id", "inflow_usd", "outflow_usd", net.alias("net_usd"), "in_transfers", "out_transfers",
        safe_ratio(net, F.col("inflow_usd") + F.col("outflow_usd")).alias("imbalance"))


def chain_metrics_long(net: DataFrame) -> DataFrame:
    """Net-flow metrics reshaped to (chain_id, metric, value)."""
    metrics = ["inflow_usd", "outflow_usd", "net_usd", "in_transfers", "out_transfers"]
    wide = net.select("chain_id", *[F.col(m).cast("double").alias(m) for m in metrics])
    return wide.unpivot("chain_id", metrics, "metric", "value")


def bridge_balance(valid: DataFrame, tokens: DataFrame) -> DataFrame:
    """Token amount moved in and out of each chain (executed, cross-chain transfers)."""
    moved = valid.where((F.col("status") == "executed") & (F.col("source_chain_id") != F.col("destination_chain_id")))
    sides = moved.select("symbol", F.explode(F.array(
        F.struct(F.col("destination_chain_id").alias("chain_id"), F.col("amount").alias("amt_in"),
                 F.lit(None).cast("double").alias("amt_out")),
        F.struct(F.col("source_chain_id").alias("chain_id"), F.lit(None).cast("double").alias("amt_in"),
                 F.col("amount").alias("amt_out")),
    )).alias("s")).select("symbol", "s.*")
    per = sides.groupBy("chain_id", "symbol").agg(
        F.coalesce(F.sum("amt_in"), F.lit(0.0)).alias("amount_in"),
        F.coalesce(F.sum("amt_out"), F.lit(0.0)).alias("amount_out"))
    origin = tokens.select("symbol", F.col("origin_chain_id"))
    return per.join(origin, "symbol", "left").select(
        "chain_id", "symbol", "amount_in", "amount_out",
        (F.col("amount_in") - F.col("amount_out")).alias("net_amount"),
        F.coalesce(F.col("origin_chain_id") == F.col("chain_id"), F.lit(False)).alias("is_origin"))


def fee_revenue(valued: DataFrame) -> DataFrame:
    """Gateway fees in USD, the volume they were charged on and the fee rate."""
    fee_usd = F.col("fee") * F.col("price_usd")
    df = valued.select(month_start("block_day").alias("month"), *ROUTE, fee_usd.alias("fee_usd"), "usd_value")
    per = df.groupBy("month", *ROUTE).agg(
        F.coalesce(F.sum("fee_usd"), F.lit(0.0)).alias("fee_usd"),
        F.coalesce(F.sum(F.when(F.col("fee_usd").isNotNull(), F.col("usd_value"))), F.lit(0.0)).alias("usd_volume"),
        F.count("fee_usd").alias("priced_fees"))
    return per.select("month", *ROUTE, "fee_usd", "usd_volume",
                      safe_ratio(F.col("fee_usd"), F.col("usd_volume")).alias("fee_rate"), "priced_fees")


def route_changes(valid: DataFrame, p1=("2025-01-01", "2025-04-01"), p2=("2025-04-01", "2025-07-01"),
                  min_transfers: int = 1) -> DataFrame:
    """Routes kept, gained or lost between two half-open periods."""
    in1 = in_time_range(*p1)
    in2 = in_time_range(*p2)
    per = valid.where(in1 | in2).groupBy(*ROUTE).agg(
        F.count_if(in1).alias("transfers_1"), F.count_if(in2).alias("transfers_2"))
    a1 = F.col("transfers_1") >= min_transfers
    a2 = F.col("transfers_2") >= min_transfers
    return per.where(a1 | a2).select(
        *ROUTE,
        F.when(a1 & a2, "kept").when(a2, "gained").otherwise("lost").alias("change"),
        "transfers_1", "transfers_2")


def chain_edges(flows: DataFrame, loops: bool = False, min_transfers: int = 1) -> DataFrame:
    """Weighted directed edge list of chains from route flows."""
    e = flows.where(F.col("transfers") >= min_transfers)
    if not loops:
        e = e.where(F.col("source_chain_id") != F.col("destination_chain_id"))
    return e.select(F.col("source_chain_id").alias("src"), F.col("destination_chain_id").alias("dst"),
                    F.col("transfers").alias("n"), F.col("usd_volume").alias("weight"))


def degrees(edges: DataFrame) -> DataFrame:
    """In/out/total degree and weighted degree per node of an edge list."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("src").alias("chain_id"), F.lit(False).alias("inbound"), "weight"),
        F.struct(F.col("dst").alias("chain_id"), F.lit(True).alias("inbound"), "weight"),
    )).alias("e")).select("e.*")
    per = ends.groupBy("chain_id").agg(
        F.count_if(F.col("inbound")).alias("in_degree"),
        F.count_if(~F.col("inbound")).alias("out_degree"),
        F.coalesce(F.sum(F.when(F.col("inbound"), F.col("weight"))), F.lit(0.0)).alias("in_weight"),
        F.coalesce(F.sum(F.when(~F.col("inbound"), F.col("weight"))), F.lit(0.0)).alias("out_weight"))
    return per.select("chain_id", "in_degree", "out_degree", (F.col("in_degree") + F.col("out_degree")).alias("degree"),
                      "in_weight", "out_weight")


def graph_summary(edges: DataFrame) -> DataFrame:
    """One row: nodes, edges, self-loops, density and mean out-degree."""
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("v")).agg(F.count_distinct("v")).scalar()
    counts = edges.agg(F.count(F.lit(1)).alias("edges"), F.count_if(F.col("src") == F.col("dst")).alias("self_loops"))
    counts = counts.select(nodes.alias("nodes"), "edges", "self_loops")
    n = F.col("nodes")
    return counts.select(
        "nodes", "edges", "self_loops",
        F.when(n >= 2, (F.col("edges") - F.col("self_loops")) / (n * (n - 1))).alias("density"),
        F.when(n > 0, F.col("edges") / n).alias("mean_out_degree"))


def reciprocity(edges: DataFrame) -> DataFrame:
    """Per unordered pair: edge weights both ways, and the share of answered edges."""
    e = edges.where(F.col("src") != F.col("dst"))
    pairs = e.groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).agg(
        F.coalesce(F.sum(F.when(F.col("src") < F.col("dst"), F.col("n"))), F.lit(0)).cast("long").alias("n_ab"),
        F.coalesce(F.sum(F.when(F.col("src") > F.col("dst"), F.col("n"))), F.lit(0)).cast("long").alias("n_ba"))
    both = (F.col("n_ab") > 0) & (F.col("n_ba") > 0)
    all_edges = F.sum(F.when(F.col("n_ab") > 0, 1).otherwise(0) + F.when(F.col("n_ba") > 0, 1).otherwise(0)).over(
        Window.partitionBy())
    answered = F.sum(F.when(both, 2).otherwise(0)).over(Window.partitionBy())
    return pairs.select(
        "a", "b", "n_ab", "n_ba", both.alias("reciprocal"),
        safe_ratio(F.least("n_ab", "n_ba"), F.greatest("n_ab", "n_ba")).alias("balance"),
        safe_ratio(answered, all_edges).alias("answered_share"))


def sankey_nodes(flows: DataFrame, chains: DataFrame) -> DataFrame:
    """Flow-diagram nodes: (side, chain) with dense 0-based ids, sources first."""
    names = chains.select("chain_id", F.col("chain_name").alias("label"))
    ends = (flows.select(F.lit("source").alias("side"), F.col("source_chain_id").alias("chain_id"))
            .unionByName(flows.select(F.lit("target").alias("side"), F.col("destination_chain_id").alias("chain_id")))
            .distinct().join(names, "chain_id", "left"))
    w = Window.orderBy(F.col("side").asc(), F.col("label").asc_nulls_last(), F.col("chain_id").asc())
    return ends.select((F.row_number().over(w) - 1).cast("int").alias("node"), "side", "chain_id", "label")


def sankey_links(flows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Flow-diagram links: source node, target node, USD value, transfers."""
    src = nodes.where(F.col("side") == "source").select(F.col("node").alias("source"),
                                                         F.col("chain_id").alias("source_chain_id"))
    dst = nodes.where(F.col("side") == "target").select(F.col("node").alias("target"),
                                                         F.col("chain_id").alias("destination_chain_id"))
    return (flows.join(src, "source_chain_id").join(dst, "destination_chain_id")
            .select("source", "target", F.col("usd_volume").alias("value"), "transfers"))


def heatmap_cells(flows: DataFrame, chains: DataFrame) -> DataFrame:
    """Every (source, destination) chain pair with transfers, volume and log10(1+volume)."""
    # every ordered pair of the (fixed, size-checked) chain list: two explodes
    # of the id list, no join
    ids = chains.agg(F.sort_array(F.collect_list("chain_id")).alias("_ids"))
    grid = (ids.select(F.explode("_ids").alias("source_chain_id"), "_ids")
            .select("source_chain_id", F.explode("_ids").alias("destination_chain_id")))
    cells = grid.join(flows.select(*ROUTE, "transfers", "usd_volume"), ROUTE, "left").select(
        *ROUTE, F.coalesce("transfers", F.lit(0)).cast("long").alias("transfers"),
        F.coalesce("usd_volume", F.lit(0.0)).alias("usd_volume"))
    return cells.select("*", F.log10(F.lit(1.0) + F.col("usd_volume")).alias("log_usd"))


TRANSFER_TYPES = ["send_token", "call_with_token", "deposit_address"]


def daily_by_type(valued: DataFrame, start="2025-01-01", end="2025-06-30") -> DataFrame:
    """USD volume per UTC day, one column per transfer type, every day present."""
    per = (valued.where(F.col("transfer_type").isin(*TRANSFER_TYPES))
           .groupBy(F.col("block_day").alias("day")).pivot("transfer_type", TRANSFER_TYPES)
           .agg(F.sum("usd_value")))
    days = valued.sparkSession.range(1).select(F.explode(F.sequence(date_lit(start), date_lit(end))).alias("day"))
    return days.join(per, "day", "left").select(
        "day", *[F.coalesce(F.col(t), F.lit(0.0)).alias(t) for t in TRANSFER_TYPES])


def _resolve_names(names: list[str], aliases: DataFrame) -> DataFrame:
    spark = aliases.sparkSession
    wanted = constant_table(spark, [("name", "string")], [(n,) for n in names]).select(norm_key("name").alias("alias"))
    return wanted.join(aliases, "alias").select("chain_id").distinct()


def dashboard_filter(valid: DataFrame, aliases: DataFrame, start="2025-03-01", end="2025-04-01",
                     src=("aurelis", "Dunmar "), dst=(), symbols=(), statuses=()) -> DataFrame:
    """Transfers in [start, end) restricted by optional include-lists.

    The time range is a plain comparison on block_time so it reaches the scan;
    list entries are matched case-insensitively after trimming, chain entries
    by name or alias.  The resolved id lists are tiny and join map-side.
    """
    df = valid.where(in_time_range(start, end))
    if src:
        df = df.join(F.broadcast(_resolve_names(list(src), aliases).withColumnRenamed("chain_id", "source_chain_id")),
                     "source_chain_id", "left_semi")
    if dst:
        df = df.join(F.broadcast(_resolve_names(list(dst), aliases)
                                 .withColumnRenamed("chain_id", "destination_chain_id")),
                     "destination_chain_id", "left_semi")
    if symbols:
        df = df.where(F.upper(F.col("symbol")).isin(*[s.strip().upper() for s in symbols]))
    if statuses:
        df = df.where(F.col("status").isin(*[s.strip().lower() for s in statuses]))
    return df.select("tx_hash", "log_index", "block_time", *ROUTE, "symbol", "amount", "status")


# DuckDB statements stating the same rules over the raw tables, used as
# independent checks of the reports above.
def _valued_sql(body: str) -> str:
    return "WITH " + _CURATED_CTE + "," + _VALUED_CTE + body


_FLOWS = """,
flows AS (SELECT source_chain_id, destination_chain_id, count(*) AS transfers,
                 count(*) FILTER (WHERE status = 'executed') AS successes,
                 coalesce(sum(usd_value), 0) AS usd_volume, count(DISTINCT sender_key) AS senders
          FROM valued GROUP BY 1, 2)
"""

_EDGES = _FLOWS + """,
edges AS (SELECT source_chain_id AS src, destination_chain_id AS dst, transfers AS n, usd_volume AS weight
          FROM flows WHERE source_chain_id <> destination_chain_id)
"""

ROUTE_FLOWS_SQL = _valued_sql(_FLOWS + "SELECT * FROM flows")

ROUTE_MATRIX_SQL = _valued_sql(""",
per AS (SELECT v.source_chain_id,
               coalesce(sum(v.usd_value) FILTER (WHERE c.ecosystem = 'evm'), 0) AS evm_usd,
               coalesce(sum(v.usd_value) FILTER (WHERE c.ecosystem = 'cosmos'), 0) AS cosmos_usd
        FROM valued v LEFT JOIN chains c ON c.chain_id = v.destination_chain_id GROUP BY 1)
SELECT c.chain_id AS source_chain_id, coalesce(evm_usd, 0.0) AS evm_usd, coalesce(cosmos_usd, 0.0) AS cosmos_usd,
       coalesce(evm_usd, 0.0) + coalesce(cosmos_usd, 0.0) AS total_usd
FROM chains c LEFT JOIN per ON per.source_chain_id = c.chain_id
""")

ROUTE_SUBTOTALS_SQL = _valued_sql(""",
e AS (SELECT v.*, c.ecosystem FROM valued v LEFT JOIN chains c ON c.chain_id = v.source_chain_id)
SELECT CAST(CASE grouping(ecosystem, source_chain_id, symbol) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END
            AS INTEGER) AS level,
       ecosystem, source_chain_id, symbol, count(*) AS transfers, coalesce(sum(usd_value), 0) AS usd_volume
FROM e GROUP BY ROLLUP (ecosystem, source_chain_id, symbol)
""")

ENRICH_CHAIN_NAMES_SQL = _valued_sql(_FLOWS + """
SELECT f.source_chain_id, f.destination_chain_id, s.chain_name AS source_name, s.ecosystem AS source_ecosystem,
       s.is_active AS source_active, d.chain_name AS destination_name, d.ecosystem AS destination_ecosystem,
       d.is_active AS destination_active, f.transfers, f.usd_volume
FROM flows f LEFT JOIN chains s ON s.chain_id = f.source_chain_id LEFT JOIN chains d ON d.chain_id = f.destination_chain_id
""")

_NET = """,
x AS (SELECT * FROM valued WHERE source_chain_id <> destination_chain_id),
sides AS (SELECT destination_chain_id AS chain_id, TRUE AS inbound, usd_value FROM x
          UNION ALL SELECT source_chain_id, FALSE, usd_value FROM x),
per AS (SELECT chain_id, coalesce(sum(usd_value) FILTER (WHERE inbound), 0) AS inflow_usd,
               coalesce(sum(usd_value) FILTER (WHERE NOT inbound), 0) AS outflow_usd,
               count(*) FILTER (WHERE inbound) AS in_transfers, count(*) FILTER (WHERE NOT inbound) AS out_transfers
        FROM sides GROUP BY chain_id),
net AS (SELECT chain_id, inflow_usd, outflow_usd, inflow_usd - outflow_usd AS net_usd, in_transfers, out_transfers,
               CASE WHEN inflow_usd + outflow_usd <> 0 THEN (inflow_usd - outflow_usd) / (inflow_usd + outflow_usd) END
                 AS imbalance FROM per)
"""

CHAIN_NET_FLOW_SQL = _valued_sql(_NET + "SELECT * FROM net")

CHAIN_METRICS_LONG_SQL = _valued_sql(_NET + """
SELECT chain_id, metric, value FROM (
  SELECT chain_id, inflow_usd::DOUBLE AS inflow_usd, outflow_usd::DOUBLE AS outflow_usd, net_usd::DOUBLE AS net_usd,
         in_transfers::DOUBLE AS in_transfers, out_transfers::DOUBLE AS out_transfers FROM net)
UNPIVOT INCLUDE NULLS (value FOR metric IN (inflow_usd, outflow_usd, net_usd, in_transfers, out_transfers))
""")

TOKEN_BRIDGE_BALANCE_SQL = "WITH " + _CURATED_CTE + """,
x AS (SELECT * FROM valid WHERE status = 'executed' AND source_chain_id <> destination_chain_id),
sides AS (SELECT destination_chain_id AS chain_id, symbol, amount AS a_in, NULL::DOUBLE AS a_out FROM x
          UNION ALL SELECT source_chain_id, symbol, NULL, amount FROM x),
per AS (SELECT chain_id, symbol, coalesce(sum(a_in), 0) AS amount_in, coalesce(sum(a_out), 0) AS amount_out
        FROM sides GROUP BY 1, 2)
SELECT per.chain_id, per.symbol, amount_in, amount_out, amount_in - amount_out AS net_amount,
       coalesce(t.origin_chain_id = per.chain_id, FALSE) AS is_origin
FROM per LEFT JOIN tokens t ON t.symbol = per.symbol
"""

FEE_REVENUE_BY_ROUTE_SQL = _valued_sql(""",
f AS (SELECT CAST(date_trunc('month', block_day) AS DATE) AS month, source_chain_id, destination_chain_id,
             fee * price_usd AS fee_usd, usd_value FROM valued),
per AS (SELECT month, source_chain_id, destination_chain_id, coalesce(sum(fee_usd), 0) AS fee_usd,
               coalesce(sum(usd_value) FILTER (WHERE fee_usd IS NOT NULL), 0) AS usd_volume,
               count(fee_usd) AS priced_fees FROM f GROUP BY 1, 2, 3)
SELECT month, source_chain_id, destination_chain_id, fee_usd, usd_volume,
       CASE WHEN usd_volume <> 0 THEN fee_usd / usd_volume END AS fee_rate, priced_fees FROM per
""")

ROUTE_CHANGES_SQL = "WITH " + _CURATED_CTE + """,
per AS (SELECT source_chain_id, destination_chain_id,
               count(*) FILTER (WHERE block_time >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
                                  AND block_time < TIMESTAMPTZ '2025-04-01 00:00:00+00') AS transfers_1,
               count(*) FILTER (WHERE block_time >= TIMESTAMPTZ '2025-04-01 00:00:00+00'
                                  AND block_time < TIMESTAMPTZ '2025-07-01 00:00:00+00') AS transfers_2
        FROM valid GROUP BY 1, 2)
SELECT source_chain_id, destination_chain_id,
       CASE WHEN transfers_1 >= 1 AND transfers_2 >= 1 THEN 'kept' WHEN transfers_2 >= 1 THEN 'gained' ELSE 'lost' END
         AS change, transfers_1, transfers_2
FROM per WHERE transfers_1 >= 1 OR transfers_2 >= 1
"""

CHAIN_EDGES_SQL = _valued_sql(_EDGES + "SELECT * FROM edges")

CHAIN_DEGREES_SQL = _valued_sql(_EDGES + """,
ends AS (SELECT src AS chain_id, FALSE AS inbound, weight FROM edges UNION ALL SELECT dst, TRUE, weight FROM edges)
SELECT chain_id, count(*) FILTER (WHERE inbound) AS in_degree, count(*) FILTER (WHERE NOT inbound) AS out_degree,
       count(*) AS degree, coalesce(sum(weight) FILTER (WHERE inbound), 0) AS in_weight,
       coalesce(sum(weight) FILTER (WHERE NOT inbound), 0) AS out_weight
FROM ends GROUP BY chain_id
""")

CHAIN_GRAPH_SUMMARY_SQL = _valued_sql(_FLOWS + """,
e AS (SELECT source_chain_id AS src, destination_chain_id AS dst FROM flows),
n AS (SELECT count(DISTINCT v) AS nodes FROM (SELECT src AS v FROM e UNION ALL SELECT dst FROM e)),
c AS (SELECT count(*) AS edges, count(*) FILTER (WHERE src = dst) AS self_loops FROM e)
SELECT nodes, edges, self_loops,
       CASE WHEN nodes >= 2 THEN (edges - self_loops) / (nodes * (nodes - 1)) END AS density,
       CASE WHEN nodes > 0 THEN edges / nodes END AS mean_out_degree
FROM n, c
""")

ROUTE_RECIPROCITY_SQL = _valued_sql(_EDGES + """,
pairs AS (SELECT least(src, dst) AS a, greatest(src, dst) AS b,
                 CAST(coalesce(sum(n) FILTER (WHERE src < dst), 0) AS BIGINT) AS n_ab,
                 CAST(coalesce(sum(n) FILTER (WHERE src > dst), 0) AS BIGINT) AS n_ba
          FROM edges GROUP BY 1, 2),
ans AS (SELECT count(*) FILTER (WHERE EXISTS (SELECT 1 FROM edges r WHERE r.src = e.dst AND r.dst = e.src))
                 / count(*) AS answered_share FROM edges e)
SELECT a, b, n_ab, n_ba, n_ab > 0 AND n_ba > 0 AS reciprocal,
       least(n_ab, n_ba) / greatest(n_ab, n_ba) AS balance, answered_share
FROM pairs, ans
""")

_NODES = _FLOWS + """,
ends AS (SELECT DISTINCT 'source' AS side, source_chain_id AS chain_id FROM flows
         UNION SELECT DISTINCT 'target', destination_chain_id FROM flows),
nodes AS (SELECT CAST(row_number() OVER (ORDER BY side, c.chain_name, e.chain_id) - 1 AS INTEGER) AS node, side,
                 e.chain_id, c.chain_name AS label
          FROM ends e LEFT JOIN chains c USING (chain_id))
"""

SANKEY_NODES_SQL = _valued_sql(_NODES + "SELECT * FROM nodes")

SANKEY_LINKS_SQL = _valued_sql(_NODES + """
SELECT s.node AS source, t.node AS target, f.usd_volume AS value, f.transfers
FROM flows f JOIN nodes s ON s.side = 'source' AND s.chain_id = f.source_chain_id
JOIN nodes t ON t.side = 'target' AND t.chain_id = f.destination_chain_id
""")

ROUTE_HEATMAP_CELLS_SQL = _valued_sql(_FLOWS + """
SELECT s.chain_id AS source_chain_id, d.chain_id AS destination_chain_id, coalesce(f.transfers, 0) AS transfers,
       coalesce(f.usd_volume, 0.0) AS usd_volume, log10(1 + coalesce(f.usd_volume, 0.0)) AS log_usd
FROM chains s CROSS JOIN chains d
LEFT JOIN flows f ON f.source_chain_id = s.chain_id AND f.destination_chain_id = d.chain_id
""")

DAILY_VOLUME_WIDE_SQL = _valued_sql(""",
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-01-01', DATE '2025-07-01', INTERVAL 1 DAY) t(d)),
per AS (SELECT block_day AS day,
               sum(usd_value) FILTER (WHERE transfer_type = 'send_token') AS send_token,
               sum(usd_value) FILTER (WHERE transfer_type = 'call_with_token') AS call_with_token,
               sum(usd_value) FILTER (WHERE transfer_type = 'deposit_address') AS deposit_address
        FROM valued GROUP BY 1)
SELECT days.day, coalesce(send_token, 0.0) AS send_token, coalesce(call_with_token, 0.0) AS call_with_token,
       coalesce(deposit_address, 0.0) AS deposit_address
FROM days LEFT JOIN per USING (day)
""")

DASHBOARD_FILTER_SQL = "WITH " + _CURATED_CTE + """
SELECT tx_hash, log_index, block_time, source_chain_id, destination_chain_id, symbol, amount, status
FROM valid
WHERE block_time >= TIMESTAMPTZ '2025-03-01 00:00:00+00' AND block_time < TIMESTAMPTZ '2025-04-01 00:00:00+00'
  AND source_chain_id IN (SELECT chain_id FROM aliases WHERE alias IN ('aurelis', 'dunmar'))
"""

TRANSFERS_BY_BOUND_PARAMETERS_SQL = "WITH " + _CURATED_CTE + """
SELECT symbol, count(*) AS transfers, sum(amount) AS amount FROM valid
WHERE source_chain_id = (SELECT min(chain_id) FROM aliases WHERE alias = 'aurelis')
  AND destination_chain_id = (SELECT min(chain_id) FROM aliases WHERE alias = 'dunmar')
  AND block_time >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND block_time < TIMESTAMPTZ '2025-07-01 00:00:00+00'
GROUP BY symbol
"""


def route_concentration(valued: DataFrame) -> DataFrame:
    """How concentrated each source chain's outbound USD volume is, per month.

    Per (month, source chain): destinations used, the Herfindahl index of the
    destinations' volume shares (1 = all volume to one chain) and the share of
    the largest destination.  Works on the aggregated (month, route) table.
    """
    per = valued.groupBy(month_start("block_day").alias("month"), *ROUTE).agg(_usd_volume())
    w = Window.partitionBy("month", "source_chain_id")
    shares = per.select("*", safe_ratio(F.col("usd_volume"), F.sum("usd_volume").over(w)).alias("_s"))
    return shares.groupBy("month", "source_chain_id").agg(
        F.count(F.lit(1)).alias("destinations"),
        F.sum("usd_volume").alias("usd_volume"),
        F.sum(F.col("_s") * F.col("_s")).alias("hhi"),
        F.max("_s").alias("top_share"))


ROUTE_CONCENTRATION_SQL = _valued_sql(""",
per AS (SELECT CAST(date_trunc('month', block_day) AS DATE) AS month, source_chain_id, destination_chain_id,
               coalesce(sum(usd_value), 0) AS usd_volume FROM valued GROUP BY 1, 2, 3),
s AS (SELECT *, CASE WHEN sum(usd_volume) OVER (PARTITION BY month, source_chain_id) <> 0
                     THEN usd_volume / sum(usd_volume) OVER (PARTITION BY month, source_chain_id) END AS sh FROM per)
SELECT month, source_chain_id, count(*) AS destinations, sum(usd_volume) AS usd_volume, sum(sh * sh) AS hhi,
       max(sh) AS top_share
FROM s GROUP BY 1, 2
""")


def stable_share_by_route(valued: DataFrame, tokens: DataFrame) -> DataFrame:
    """Per route and Monday week: USD volume, the part carried by stable tokens, and its share."""
    stable = tokens.select(F.col("symbol").alias("_sym"), F.col("is_stable").alias("_stable"))
    df = valued.join(stable, F.col("symbol") == F.col("_sym"), "left")
    per = df.groupBy(week_start("block_day").alias("week"), *ROUTE).agg(
        _usd_volume(),
        F.coalesce(F.sum(F.when(F.col("_stable"), F.col("usd_value"))), F.lit(0.0)).alias("stable_usd"))
    return per.select("week", *ROUTE, "usd_volume", "stable_usd",
                      safe_ratio(F.col("stable_usd"), F.col("usd_volume")).alias("stable_share"))


STABLECOIN_ROUTE_SHARE_SQL = _valued_sql(""",
s AS (SELECT v.*, t.is_stable FROM valued v LEFT JOIN tokens t ON t.symbol = v.symbol),
per AS (SELECT CAST(date_trunc('week', block_day) AS DATE) AS week, source_chain_id, destination_chain_id,
               coalesce(sum(usd_value), 0) AS usd_volume,
               coalesce(sum(usd_value) FILTER (WHERE is_stable), 0) AS stable_usd
        FROM s GROUP BY 1, 2, 3)
SELECT *, CASE WHEN usd_volume <> 0 THEN stable_usd / usd_volume END AS stable_share FROM per
""")
