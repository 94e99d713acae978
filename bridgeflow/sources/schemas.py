"""Declared schemas of the raw warehouse extracts.

Raw files are always read with these schemas; a file that lacks a declared
column is rejected instead of producing a silent null column.
"""

from pyspark.sql import types as T

CHAINS = T.StructType([
    T.StructField("chain_id", T.LongType()),
    T.StructField("chain_name", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("ecosystem", T.StringType()),
    T.StructField("native_symbol", T.StringType()),
    T.StructField("aliases", T.ArrayType(T.StringType())),
    T.StructField("gateway_address", T.StringType()),
    T.StructField("launched_at", T.TimestampType()),
    T.StructField("is_active", T.BooleanType()),
])

TOKENS = T.StructType([
    T.StructField("token_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("denom", T.StringType()),
    T.StructField("decimals", T.IntegerType()),
    T.StructField("origin_chain_id", T.LongType()),
    T.StructField("is_stable", T.BooleanType()),
])

TOKEN_TRANSFERS = T.StructType([
    T.StructField("tx_hash", T.StringType()),
    T.StructField("log_index", T.IntegerType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("block_time", T.TimestampType()),
    T.StructField("source_chain", T.StringType()),
    T.StructField("destination_chain", T.StringType()),
    T.StructField("sender", T.StringType()),
    T.StructField("recipient", T.StringType()),
    T.StructField("denom", T.StringType()),
    T.StructField("amount_raw", T.DecimalType(38, 0)),
    T.StructField("fee_raw", T.DecimalType(38, 0)),
    T.StructField("transfer_type", T.StringType()),
    T.StructField("deposit_address", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("memo", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

MESSAGE_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("message_id", T.StringType()),
    T.StructField("event_kind", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("chain", T.StringType()),
    T.StructField("source_chain", T.StringType()),
    T.StructField("destination_chain", T.StringType()),
    T.StructField("sender", T.StringType()),
    T.StructField("destination_contract", T.StringType()),
    T.StructField("tx_hash", T.StringType()),
    T.StructField("gas_paid_raw", T.DecimalType(38, 0)),
    T.StructField("details", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

TOKEN_PRICES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("observed_at", T.TimestampType()),
    T.StructField("price_usd", T.DoubleType()),
    T.StructField("feed", T.StringType()),
])

RAW_SCHEMAS = {
    "chains": CHAINS,
    "tokens": TOKENS,
    "token_transfers": TOKEN_TRANSFERS,
    "message_events": MESSAGE_EVENTS,
    "token_prices": TOKEN_PRICES,
}
