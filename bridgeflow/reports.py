"""Named reports: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the raw tables (``chains``, ``tokens``,
``token_transfers``, ``message_events``, ``token_prices``) as parquet.  Each
report reads them with their declared schemas, applies the curation rules
and runs its operator with the dashboard's default parameters.  Nothing is
collected; the caller decides how to act on the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgeflow.graph import algorithms, circles, clusters, funds, lookalikes
from bridgeflow.graph import edges as gedges
from bridgeflow.functions.text import norm_key
from bridgeflow.functions.timeparts import utc_instant as utc_instant
from bridgeflow.operators import (
    backlog,
    curated,
    delivery_times,
    failure_model,
    flows,
    journeys,
    messages,
    overview,
    quality,
    revisions,
    shortfalls,
    sketches,
    trends,
)
from bridgeflow.operators.quantiles import approx_quantiles, exact_quantiles
from bridgeflow.plans import audience, dashboard, merge, refresh, route_store
from bridgeflow.plans.versions import VersionedStore
from bridgeflow.session import stored, work_dir
from bridgeflow.sources import params
from bridgeflow.functions.timeparts import utc_day
from bridgeflow.sources.files import input_fingerprint, read_or_none, read_stored, table_path
from bridgeflow.sources.schemas import MESSAGE_EVENTS, TOKEN_TRANSFERS
from bridgeflow.streaming import jobs as stream_jobs
from bridgeflow.streaming import sinks
from bridgeflow.tables import TransferData

QUANTILE_QS = [0.25, 0.5, 0.9, 0.99]


def _data(spark: SparkSession, data_dir: str) -> TransferData:
    """Lazy inputs of one report; files are listed anew each time."""
    return TransferData(spark, data_dir)


def _fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Identity of the raw input files, for state that a rerun may resume."""
    names = ["chains", "tokens", "token_transfers", "message_events", "token_prices"]
    return input_fingerprint(spark, [table_path(data_dir, n) for n in names])


# curation -------------------------------------------------------------------

def load_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid current transfers, one row each (the curated transfer table)."""
    return _data(spark, data_dir).valid_transfers.select(*curated.CURATED_COLUMNS)


def quarantine_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current transfers that fail validation, with the first failing reason."""
    return _data(spark, data_dir).quarantine


def latest_transfer_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest and first status and delivery counts of every transfer key."""
    return curated.latest_transfer_status(_data(spark, data_dir).raw_transfers)


def load_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean price per token and instant."""
    return _data(spark, data_dir).clean_prices


def value_transfers_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid current transfers valued in USD with the latest earlier clean price."""
    return _data(spark, data_dir).valued_transfers.select(
        "tx_hash", "log_index", "block_time", "symbol", "amount", "price_usd", "usd_value", "price_age_seconds")


def load_message_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message events without repeated deliveries, chain names resolved."""
    return _data(spark, data_dir).kept_events


# overview -------------------------------------------------------------------

def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures: transfers, USD volume, senders, routes, mean and exact median value, success rate."""
    return overview.kpis(_data(spark, data_dir).valued_transfers)


def volume_series(spark: SparkSession, data_dir: str, grain: str = "day") -> DataFrame:
    """Transfers, USD volume and senders per calendar bucket (day, week, month or quarter) and source chain."""
    return overview.volume_series(_data(spark, data_dir).valued_transfers, grain)


def volume_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily transfers and USD volume for every day of the range and every chain, zero where nothing moved."""
    d = _data(spark, data_dir)
    return overview.volume_series_filled(d.valued_transfers, d.chains)


def cumulative_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals of transfers and USD volume per source chain over the gap-free daily series."""
    return overview.cumulative(volume_series_filled(spark, data_dir))


def moving_average_volume(spark: SparkSession, data_dir: str, n: int = 7) -> DataFrame:
    """Trailing n-day mean of daily USD volume per source chain, null until n days exist."""
    return overview.moving_average(volume_series_filled(spark, data_dir), n)


def period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly USD volume per source chain against the previous week, absolute and relative."""
    d = _data(spark, data_dir)
    return overview.weekly_change(d.valued_transfers, d.chains)


def kpi_period_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers, USD volume, senders and routes in the last 30 days against the 30 days before."""
    return overview.kpi_delta(_data(spark, data_dir).valued_transfers)


def breakdown_by_chain_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers, USD volume, senders and mean value per source chain and token."""
    return overview.breakdown(_data(spark, data_dir).valued_transfers, ["source_chain_id", "symbol"])


def volume_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each route's share of USD volume within its source chain and overall."""
    return overview.volume_share(_data(spark, data_dir).valued_transfers)


def top_chains_with_other(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Top k destination chains by USD volume plus one 'Other' row for the rest."""
    d = _data(spark, data_dir)
    return overview.top_destinations_with_other(d.valued_transfers, d.chains, k)


def top_tokens_per_chain(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k tokens with the most USD volume leaving each source chain."""
    return overview.top_tokens_per_chain(_data(spark, data_dir).valued_transfers, k)


def top_senders_share(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Largest senders by USD volume, their share of all volume, routes and tokens used."""
    return overview.top_senders_share(_data(spark, data_dir).valued_transfers, k)


def usd_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of transfer USD values in fixed-width log10 bins, open-ended at both sides."""
    return overview.log_histogram(_data(spark, data_dir).valued_transfers)


def size_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers, volume, senders and volume share per named size band of USD value."""
    return overview.size_bands(_data(spark, data_dir).valued_transfers)


def usd_quantiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact continuous quantiles of transfer USD value per destination chain."""
    return exact_quantiles(_data(spark, data_dir).valued_transfers, ["destination_chain_id"], "usd_value", QUANTILE_QS)


def usd_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles (rank error below 1 %) of transfer USD value per destination chain."""
    return approx_quantiles(_data(spark, data_dir).valued_transfers, ["destination_chain_id"], "usd_value",
                            QUANTILE_QS)


def status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per status and success rate per month and source chain."""
    return overview.status_mix(_data(spark, data_dir).valid_transfers)


def activity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers and senders per UTC weekday and hour, all 168 cells."""
    return overview.weekday_hour_grid(_data(spark, data_dir).valid_transfers)


def new_returning_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active, new and returning senders per Monday week."""
    return overview.new_returning(_data(spark, data_dir).valid_transfers)


def sender_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Senders grouped by first month and how many are active again k months later."""
    return overview.cohort_retention(_data(spark, data_dir).valid_transfers)


def approx_daily_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct senders per day and chain, per chain and overall, from mergeable sketches."""
    return overview.approx_senders(_data(spark, data_dir).valid_transfers)


# flows ----------------------------------------------------------------------

def route_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers, successes, USD volume and distinct senders per directed chain route."""
    return flows.route_flows(_data(spark, data_dir).valued_transfers)


def route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """USD volume per source chain split by the destination chain's ecosystem, zero-filled."""
    d = _data(spark, data_dir)
    return flows.route_matrix(d.valued_transfers, d.chains)


def route_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """USD volume and transfers rolled up over ecosystem, source chain and token, with a level marker."""
    d = _data(spark, data_dir)
    return flows.route_subtotals(d.valued_transfers, d.chains)


def enrich_chain_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route flows with names, ecosystems and activity flags of both chains."""
    d = _data(spark, data_dir)
    return flows.enrich_flows(flows.route_flows(d.valued_transfers), d.chains)


def chain_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inflow, outflow, net USD and imbalance per chain, self-routes excluded."""
    return flows.net_flow(_data(spark, data_dir).valued_transfers)


def chain_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-chain net-flow metrics as (chain, metric, value) rows for faceted charts."""
    return flows.chain_metrics_long(chain_net_flow(spark, data_dir))


def token_bridge_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token amounts moved into and out of each chain, showing where bridged supply accumulates."""
    d = _data(spark, data_dir)
    return flows.bridge_balance(d.valid_transfers, d.tokens)


def bridge_shortfalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Times when more of a bridged token had left a chain than had ever arrived there."""
    d = _data(spark, data_dir)
    return shortfalls.bridge_shortfalls(d.resolved_transfers, d.tokens)


def fee_revenue_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gateway fees in USD per month and route, with the volume they were charged on and the fee rate."""
    return flows.fee_revenue(_data(spark, data_dir).valued_transfers)


def route_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes kept, gained and lost between two periods."""
    return flows.route_changes(_data(spark, data_dir).valid_transfers)


def chain_edges(spark: SparkSession, data_dir: str, loops: bool = False, min_transfers: int = 1) -> DataFrame:
    """Weighted directed chain-to-chain edges from route flows (optionally with self-loops, busy routes only)."""
    return flows.chain_edges(route_flows(spark, data_dir), loops, min_transfers)


def chain_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """In, out and total degree and weighted degree per chain."""
    return flows.degrees(chain_edges(spark, data_dir))


def chain_graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: nodes, edges, self-loops, density and mean out-degree of the chain graph."""
    return flows.graph_summary(chain_edges(spark, data_dir, loops=True, min_transfers=1))


def route_reciprocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic both ways per chain pair and the share of directed edges that are answered."""
    return flows.reciprocity(chain_edges(spark, data_dir))


def sankey_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow-diagram nodes: source and target side of every chain, dense 0-based ids."""
    d = _data(spark, data_dir)
    return flows.sankey_nodes(flows.route_flows(d.valued_transfers), d.chains)


def sankey_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow-diagram links: source node, target node, USD value and transfers per route."""
    d = _data(spark, data_dir)
    f = flows.route_flows(d.valued_transfers)
    return flows.sankey_links(f, flows.sankey_nodes(f, d.chains))


def route_heatmap_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source x destination chain pair with transfers, USD volume and log10(1 + volume)."""
    d = _data(spark, data_dir)
    return flows.heatmap_cells(flows.route_flows(d.valued_transfers), d.chains)


def daily_volume_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily USD volume with one column per transfer type, every day present."""
    return flows.daily_by_type(_data(spark, data_dir).valued_transfers)


def dashboard_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid transfers in a time range, restricted by include-lists of chains, tokens and statuses."""
    d = _data(spark, data_dir)
    return flows.dashboard_filter(d.valid_transfers, d.aliases)


# messages -------------------------------------------------------------------

def message_detail_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed fields from the JSON details of message events; bad JSON gives nulls."""
    return messages.detail_fields(_data(spark, data_dir).kept_events)


def message_first_execution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each called message with its first execution within 24 hours and the delivery delay."""
    return messages.first_execution(_data(spark, data_dir).kept_events)


def message_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route: calls, matched, match rate, median and 95th percentile delivery delay."""
    return messages.delay_stats(message_first_execution(spark, data_dir))


def message_retry_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and how fast contract calls that hit an error are executed later, per route."""
    return messages.retry_recovery(_data(spark, data_dir).kept_events)


def application_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which contracts send or receive cross-chain calls, with their reach, delivery and errors."""
    events = _data(spark, data_dir).kept_events
    return messages.application_usage(events, messages.first_execution(events))


def stuck_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Called messages never executed, with their last stage and age at the end of the data."""
    return messages.stuck_messages(_data(spark, data_dir).kept_events)


def orphan_executions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Executed messages whose call never appears, counted per destination chain."""
    return messages.orphan_executions(_data(spark, data_dir).kept_events)


def message_backlog(spark: SparkSession, data_dir: str, start="2025-01-01", end="2025-07-01") -> DataFrame:
    """Calls waiting for delivery to each chain at the end of every hour, and how long the oldest has waited."""
    return backlog.message_backlog(message_first_execution(spark, data_dir), start, end)


def delivery_time_estimates(spark: SparkSession, data_dir: str, start="2025-02-01") -> DataFrame:
    """A typical and a cautious delivery time for every call, from what was known when its day began."""
    data = _data(spark, data_dir)
    return delivery_times.delivery_time_estimates(messages.first_execution(data.kept_events), data.raw_events, start)


def delivery_estimate_quality(spark: SparkSession, data_dir: str, start="2025-02-01") -> DataFrame:
    """How often deliveries kept to their estimates, and how far the typical one was off."""
    return delivery_times.estimate_quality(delivery_time_estimates(spark, data_dir, start))


def gas_paid_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepaid gas, payments, executions and gas used per month and route."""
    return messages.gas_by_route(_data(spark, data_dir).kept_events)


def stack_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers and called messages stacked into one activity table."""
    d = _data(spark, data_dir)
    t = d.valid_transfers.select(
        F.lit("transfer").alias("kind"),
        F.concat_ws("-", F.col("tx_hash"), F.col("log_index").cast("string")).alias("ref"),
        F.col("block_time").alias("at"), "source_chain_id", "destination_chain_id",
        F.col("sender_key").alias("actor"), "symbol", "amount")
    m = messages.called_messages(d.kept_events).select(
        F.lit("message").alias("kind"), F.col("message_id").alias("ref"), F.col("called_at").alias("at"),
        "source_chain_id", "destination_chain_id", "actor")
    return t.unionByName(m, allowMissingColumns=True)


# quality and trends ---------------------------------------------------------

def figure_revisions(spark: SparkSession, data_dir: str, days: int = 14) -> DataFrame:
    """Figures of each day as they were known 1 to 14 days later, against those known now."""
    d = _data(spark, data_dir)
    return revisions.figure_revisions(d.raw_transfers, d.aliases, d.tokens, d.clean_prices, d.price_bucket_seconds, days)


def volume_change_drivers(spark: SparkSession, data_dir: str, before=("2025-05-01", "2025-06-01"),
                          after=("2025-06-01", "2025-07-01")) -> DataFrame:
    """How far more transfers, larger ones and dearer tokens changed USD volume between two periods."""
    return trends.change_drivers(_data(spark, data_dir).valued_transfers, before, after)


def data_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ingest day: raw rows, exact repeats, status updates, late rows and quarantined transfers."""
    d = _data(spark, data_dir)
    return quality.data_quality_daily(d.raw_transfers, d.quarantine)


def deposit_address_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deposit addresses used for more than one transfer, with senders and first and last use."""
    return quality.deposit_address_reuse(_data(spark, data_dir).valid_transfers)


def price_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per token: share of transfers priced and median and maximum age of the price used."""
    return quality.price_coverage(_data(spark, data_dir).valued_transfers)


def token_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations, span and gaps of each token's clean price feed."""
    return quality.price_gaps(_data(spark, data_dir).clean_prices)


def route_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destinations, Herfindahl index and top share of each chain's outbound volume per month."""
    return flows.route_concentration(_data(spark, data_dir).valued_transfers)


def stablecoin_route_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route and week: USD volume, the part carried by stable tokens, and its share."""
    d = _data(spark, data_dir)
    return flows.stable_share_by_route(d.valued_transfers, d.tokens)


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose USD volume per source chain is three or more deviations from the trailing four weeks."""
    return trends.volume_anomalies(volume_series_filled(spark, data_dir))


def volume_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares linear trend of daily transfers per route, with r2."""
    return trends.trend_fit(_data(spark, data_dir).valid_transfers)


def transit_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where funds go from the chain on which they arrive: on to another, back, or nowhere within a week."""
    return journeys.transit_journeys(_data(spark, data_dir).valued_transfers)


def route_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily transfer forecast for the next 14 days per busy route (trend times weekday factor)."""
    return trends.forecast_routes(_data(spark, data_dir).valid_transfers)


def transfers_by_bound_parameters(spark: SparkSession, data_dir: str, src: str = "aurelis", dst: str = "dunmar",
                                  start="2025-01-01", end="2025-07-01") -> DataFrame:
    """Transfers and amount per token on one route and time range, parameters bound (never pasted)."""
    d = _data(spark, data_dir)
    return params.transfers_by_route(spark, d.valid_transfers, d.aliases, src, dst, start, end)


# graphs ---------------------------------------------------------------------

def _address_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return gedges.undirected_edges(_data(spark, data_dir).valid_transfers)


def address_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many addresses have each number of distinct counterparties."""
    return gedges.degree_distribution(_address_edges(spark, data_dir))


def address_components(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Components of the address graph, written as a table below ``state_dir``.

    Every propagation round is stored there too, so a run stopped half way
    resumes from its last stored round, and a finished run's table is reused.
    """
    d = _data(spark, data_dir)
    if state_dir is None:
        state_dir = work_dir(spark, f"address-components-{_fingerprint(spark, data_dir)}", fresh=False)
    table = f"{state_dir}/component_table"
    done = read_or_none(spark, table)
    if done is not None:
        return done
    pairs, names = gedges.stored_pairs(d.valid_transfers, state_dir)
    apart = pairs.where("a = b").select(F.col("a").alias("address"))
    labels = algorithms.connected_components(pairs.where("a != b"), apart, state_dir)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    gedges.named(labels.join(sizes, "component"), names, "node", "component").select(
        F.col("node").alias("address"), "component", "size").write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


def address_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted PageRank of addresses on the sender-to-recipient graph."""
    e, names = gedges.with_ids(gedges.directed_edges(_data(spark, data_dir).valid_transfers), "src", "dst")
    return gedges.named(algorithms.pagerank(e), names, "node").select(F.col("node").alias("address"), "rank")


def chain_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted PageRank of chains on the route graph, weighted by transfer count."""
    e = chain_edges(spark, data_dir, loops=False)
    return algorithms.pagerank(e, weight="n").select(F.col("node").alias("chain_id"), "rank")


def address_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles and local clustering coefficient per address."""
    t = algorithms.triangles(_address_edges(spark, data_dir))
    return t.select(F.col("node").alias("address"), "degree", "triangles", "clustering")


def busiest_sender(valid: DataFrame) -> DataFrame:
    """The sender_key with most valid transfers (ties to the smallest), as ``node``."""
    per = valid.groupBy("sender_key").agg(F.count(F.lit(1)).alias("_n"))
    return per.orderBy(F.col("_n").desc(), F.col("sender_key").asc()).limit(1).select(
        F.col("sender_key").alias("node"))


def _seed(d: TransferData, address: str | None, transfers: DataFrame) -> DataFrame:
    if address is None:
        return busiest_sender(transfers)
    return d.spark.range(1).select(norm_key(F.lit(address)).alias("node"))


def address_hops(spark: SparkSession, data_dir: str, max_hops: int = 3) -> DataFrame:
    """Fewest directed hops from the busiest sender to every address within three hops."""
    d = _data(spark, data_dir)
    e = gedges.directed_edges(d.valid_transfers)
    h = algorithms.hops_from(e, busiest_sender(d.valid_transfers), max_hops)
    return h.select(F.col("node").alias("address"), F.col("hops").cast("int"))


def trace_funds_forward(spark: SparkSession, data_dir: str, seed: str | None = None, since="2025-01-01") -> DataFrame:
    """Every address that money of ``seed`` can have reached since then, and by which transfer first.

    Follows executed transfers forward in time; the busiest sender is the default seed.
    """
    d = _data(spark, data_dir)
    transfers = stored(spark, d.valid_transfers.select(
        "sender_key", "recipient", "status", "block_time", "tx_hash", "log_index"), "transfers")
    moves = transfers.where((F.col("status") == "executed") & F.col("recipient").isNotNull()).select(
        F.col("sender_key").alias("src"), norm_key("recipient").alias("dst"), F.col("block_time").alias("at"), "tx_hash", "log_index")
    found = funds.earliest_arrivals(moves, _seed(d, seed, transfers), since)
    return found.select(F.col("node").alias("address"), "reached_at", F.col("from_node").alias("from_address"), "tx_hash",
                        "log_index", "hops")


def address_personal_pagerank(spark: SparkSession, data_dir: str, seed: str | None = None) -> DataFrame:
    """Which addresses the funds of ``seed`` (by default the busiest sender) mostly end up with."""
    d = _data(spark, data_dir)
    transfers = stored(spark, d.valued_transfers.select("sender_key", "recipient", "usd_value"), "transfers")
    paid = transfers.where((F.col("usd_value") > 0) & F.col("recipient").isNotNull()).select(
        F.col("sender_key").alias("src"), norm_key("recipient").alias("dst"), "usd_value").where("src != dst")
    start = stored(spark, _seed(d, seed, transfers), "seed")
    edges, names = gedges.with_ids(paid.groupBy("src", "dst").agg(F.sum("usd_value").alias("weight")), "src", "dst", start)
    ranks = funds.personal_pagerank(edges, gedges.numbered(start, names, "node"))
    return gedges.named(ranks, names, "node").select(F.col("node").alias("address"), "rank")


def address_strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of addresses in which money can get from each to every other and back."""
    found = algorithms.cut(circles.strong_components(gedges.directed_edges(_data(spark, data_dir).valid_transfers)))
    sizes = found.groupBy("component").agg(F.count("*").alias("size"))
    return found.join(sizes, "component").select(F.col("node").alias("address"), "component", "size")


def fastest_message_paths(spark: SparkSession, data_dir: str, seed: str = "aurelis") -> DataFrame:
    """Least total median delivery delay from one chain to every other, over multi-hop routes."""
    d = _data(spark, data_dir)
    stats = message_delay_stats(spark, data_dir)
    e = stats.where(F.col("source_chain_id").isNotNull() & F.col("destination_chain_id").isNotNull()
                    & (F.col("source_chain_id") != F.col("destination_chain_id"))
                    & F.col("p50_seconds").isNotNull()).select(
        F.col("source_chain_id").alias("src"), F.col("destination_chain_id").alias("dst"),
        F.col("p50_seconds").alias("cost"))
    seeds = d.aliases.where(F.col("alias") == F.lower(F.trim(F.lit(seed)))).select(F.col("chain_id").alias("node"))
    p = algorithms.cheapest_paths(e, seeds)
    return p.select(F.col("node").alias("chain_id"), "cost", F.col("hops").cast("int"))


def address_communities(spark: SparkSession, data_dir: str, rounds: int = 10) -> DataFrame:
    """Address communities by repeatable weighted label propagation, with community sizes."""
    edges, names = gedges.with_ids(_address_edges(spark, data_dir), "a", "b")
    labels = algorithms.label_propagation(edges, rounds)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("community_size"))
    return gedges.named(labels.join(sizes, "label"), names, "node", "label").select(
        F.col("node").alias("address"), F.col("label").alias("community"), "community_size")


def address_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Circles of addresses that send funds mostly among themselves, and how closed each circle is."""
    edges, names = gedges.with_ids(_address_edges(spark, data_dir), "a", "b")
    found = clusters.modularity_clusters(edges, algorithms.label_propagation(edges))
    return gedges.named(found, names, "node", "cluster").select(F.col("node").alias("address"), "cluster", "size", "inside", "outside")


def sybil_sender_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of senders that repeat the same routes, tokens, amounts and timings, as wallet farms do."""
    return lookalikes.sender_groups(_data(spark, data_dir).valid_transfers)


def address_k_core(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Addresses of the 3-core of the address graph and their degree inside it."""
    c = algorithms.k_core(_address_edges(spark, data_dir), k)
    return c.select(F.col("node").alias("address"), "core_degree")


# sketches and models ----------------------------------------------------------

def approx_top_senders(spark: SparkSession, data_dir: str, phi: float = 0.005) -> DataFrame:
    """Senders with at least 0.5 % of transfers, found in one pass with bounded memory."""
    hh = sketches.heavy_hitters(_data(spark, data_dir).valid_transfers, "sender_key", phi)
    return hh.select(F.col("item").alias("sender"), F.col("est_count").alias("est_transfers"))


def message_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that a called message never executes, learnt from route, caller, payload and gas."""
    return failure_model.failure_scores(_data(spark, data_dir).kept_events)


def chain_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per chain: flows in and out, success rate, PageRank, median message delay."""
    d = _data(spark, data_dir)
    net = flows.net_flow(d.valued_transfers)
    success = d.valid_transfers.groupBy(F.col("source_chain_id").alias("chain_id")).agg(
        (F.count_if(F.col("status") == "executed") / F.count(F.lit(1))).alias("success_rate"))
    rank = chain_pagerank(spark, data_dir)
    delays = messages.first_execution(d.kept_events).where(F.col("executed_at").isNotNull())
    p50 = delays.groupBy(F.col("destination_chain_id").alias("chain_id")).agg(
        F.percentile(F.col("delay_seconds").cast("double"), F.lit(0.5)).alias("p50_delay_seconds"))
    return (d.chains.select("chain_id", "chain_name")
            .join(net, "chain_id", "left").join(success, "chain_id", "left")
            .join(rank, "chain_id", "left").join(p50, "chain_id", "left")
            .select("chain_id", "chain_name",
                    F.coalesce("inflow_usd", F.lit(0.0)).alias("inflow_usd"),
                    F.coalesce("outflow_usd", F.lit(0.0)).alias("outflow_usd"),
                    F.coalesce("net_usd", F.lit(0.0)).alias("net_usd"),
                    "success_rate", "rank", "p50_delay_seconds"))


# stored tables ------------------------------------------------------------------

def write_curated_transfers(spark: SparkSession, data_dir: str, table: str | None = None,
                            quarantine_table: str | None = None) -> DataFrame:
    """Write the curated transfer and quarantine tables; return the stored curated table."""
    d = _data(spark, data_dir)
    base = work_dir(spark, "curated")
    table = table or f"{base}/transfers"
    quarantine_table = quarantine_table or f"{base}/quarantine"
    refresh.write_curated(d.valid_transfers, d.quarantine, table, quarantine_table)
    return read_stored(spark, table, d.valid_transfers.select(*curated.CURATED_COLUMNS).schema).select(
        *curated.CURATED_COLUMNS)


def write_message_events(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Write the curated event table partitioned by event date; return it."""
    table = table or f"{work_dir(spark, 'curated')}/message_events"
    kept = _data(spark, data_dir).kept_events
    refresh.write_events(kept, table)
    schema = kept.select("*", utc_day("event_time").alias("event_day")).schema
    return read_stored(spark, table, schema).select(*messages.KEPT_EVENT_COLUMNS)


def merge_transfer_batch(spark: SparkSession, data_dir: str, cutoff="2025-04-01", target: str | None = None,
                         buckets: int = 1) -> DataFrame:
    """Curated table built from rows before ``cutoff``, then the later batch merged in."""
    d = _data(spark, data_dir)
    target = target or f"{work_dir(spark, 'merge')}/current_transfers"
    t = F.col("ingested_at")
    merge.merge_deliveries(d.raw_transfers.where(t < utc_instant(cutoff)), target, buckets)
    merge.merge_deliveries(d.raw_transfers.where(t >= utc_instant(cutoff)), target, buckets)
    return merged_view(spark, data_dir, target)


def merged_view(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Valid transfers of a merge target, in the columns of the merge report."""
    d = _data(spark, data_dir)
    resolved = curated.resolve_transfers(merge.stored_current(spark, target), d.aliases, d.tokens)
    return curated.valid_transfers(resolved).select(
        "tx_hash", "log_index", "status", "amount", "source_chain_id", "destination_chain_id", "ingested_at")


def refresh_daily_route_stats(spark: SparkSession, data_dir: str, table: str | None = None,
                              first_up_to="2025-06-01") -> DataFrame:
    """Build the daily route table from rows ingested up to ``first_up_to``, then refresh it."""
    d = _data(spark, data_dir)
    table = table or f"{work_dir(spark, 'daily-route-stats')}/table"
    width = d.price_bucket_seconds
    refresh.refresh_daily_route_stats(d.raw_transfers, d.aliases, d.tokens, d.clean_prices, table, first_up_to,
                                      width)
    refresh.refresh_daily_route_stats(d.raw_transfers, d.aliases, d.tokens, d.clean_prices, table, None, width)
    return refresh.stored_daily_route_stats(spark, table).select(
        "block_day", "source_chain_id", "destination_chain_id", "symbol", "transfers", "successes", "amount",
        "usd_volume", "senders")


def _filled_route_store(spark: SparkSession, data_dir: str, path: str, first_up_to, with_calls: bool = True) -> VersionedStore:
    """The route page's tables, built from deliveries up to ``first_up_to``, then updated with the later ones."""
    d, early = _data(spark, data_dir), _data(spark, data_dir)
    known = F.col("ingested_at") <= utc_instant(first_up_to)
    early.raw_transfers, early.raw_events = d.raw_transfers.where(known), d.raw_events.where(known & F.lit(with_calls))
    tables = route_store.route_store(spark, path)
    route_store.update(early, tables, early.raw_transfers, early.raw_events)
    route_store.update(d, tables, d.raw_transfers.where(~known), d.raw_events.where(~known & F.lit(with_calls)))
    return tables


def stored_route_report(spark: SparkSession, data_dir: str, store: str | None = None, start="2025-06-01",
                        end="2025-07-01", first_up_to="2025-06-15") -> DataFrame:
    """Transfers and contract calls per route and period, answered from stored tables.

    The tables are first built from deliveries up to ``first_up_to`` and then
    brought up to date with the later ones.
    """
    tables = _filled_route_store(spark, data_dir, store or work_dir(spark, "route-store"), first_up_to)
    return route_store.route_report(tables, start, end)


def stored_audience_report(spark: SparkSession, data_dir: str, store: str | None = None, start="2025-06-01", end="2025-07-01",
                           earlier_start="2025-05-01", earlier_end="2025-06-01", first_up_to="2025-06-15") -> DataFrame:
    """Senders, returning senders and typical transfer sizes per chain and period, from stored daily summaries."""
    path = store or work_dir(spark, "audience")
    transfers = _filled_route_store(spark, data_dir, f"{path}/transfers", first_up_to, with_calls=False)
    summaries = audience.audience_store(spark, f"{path}/summaries")
    audience.update_summaries(transfers, summaries)
    return audience.audience_report(summaries, start, end, earlier_start, earlier_end)


def overview_dashboard_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild every chart table of the dashboard; a rerun skips tables already stored."""
    out_dir = out_dir or work_dir(spark, f"dashboard-{_fingerprint(spark, data_dir)}", fresh=False)
    return dashboard.refresh_dashboard(spark, data_dir, out_dir)


# streams ------------------------------------------------------------------------

def _transfer_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return sinks.read_feed(spark, table_path(data_dir, "token_transfers"), TOKEN_TRANSFERS)


def _event_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return sinks.read_feed(spark, table_path(data_dir, "message_events"), MESSAGE_EVENTS)


def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = work_dir(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def stream_daily_route_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming daily transfers and amount per route from the raw feed."""
    d = _data(spark, data_dir)
    valid = stream_jobs.valid_first_arrivals(_transfer_feed(spark, data_dir), d.aliases, d.tokens)
    return stream_jobs.daily_route_volume(valid, *_stream_dirs(spark, "stream-daily-route"))


def stream_sliding_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming one-hour windows every 15 minutes: transfers and senders per source chain."""
    d = _data(spark, data_dir)
    valid = stream_jobs.valid_first_arrivals(_transfer_feed(spark, data_dir), d.aliases, d.tokens)
    return stream_jobs.sliding_hourly_volume(valid, *_stream_dirs(spark, "stream-sliding-hourly"))


def stream_sender_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming sessions per sender: bursts separated by more than 30 minutes of silence."""
    d = _data(spark, data_dir)
    valid = stream_jobs.valid_first_arrivals(_transfer_feed(spark, data_dir), d.aliases, d.tokens)
    return stream_jobs.sender_sessions(valid, *_stream_dirs(spark, "stream-sessions"))


def stream_dedup_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming removal of re-deliveries within a day of the last emitted one."""
    return stream_jobs.dedup_deliveries(_transfer_feed(spark, data_dir), *_stream_dirs(spark, "stream-dedup"))


def stream_latest_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming upsert of the latest delivery per transfer into the stored table."""
    out, ckpt = _stream_dirs(spark, "stream-upsert")
    target = f"{out}/current_transfers"
    query = _transfer_feed(spark, data_dir).writeStream.foreachBatch(
        lambda batch, _batch_id: merge.merge_deliveries(batch, target))
    sinks.run_available(query, ckpt)
    return merged_view(spark, data_dir, target).select("tx_hash", "log_index", "status", "amount", "ingested_at")


def stream_message_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming pairing of calls with executions within a day, with delivery delays."""
    return stream_jobs.message_completion(_event_feed(spark, data_dir), *_stream_dirs(spark, "stream-completion"))


def stream_stuck_message_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming alerts for calls without execution six hours later, by event time."""
    return stream_jobs.stuck_message_alerts(_event_feed(spark, data_dir), *_stream_dirs(spark, "stream-alerts"))
