"""Small raw tables built inside tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from bridgeflow.sources.schemas import RAW_SCHEMAS

UTC = dt.timezone.utc


def ts(day: int, hour: int = 0, minute: int = 0, second: int = 0, month: int = 1) -> dt.datetime:
    return dt.datetime(2025, month, day, hour, minute, second, tzinfo=UTC)


CHAINS = [
    # chain_id, chain_name, display_name, ecosystem, native_symbol, aliases, gateway, launched_at, is_active
    (1, "alpha", "Alpha", "evm", "ALP", ["alpha-main", "alpha-1"], "0xgate", ts(1), True),
    (2, "beta", "Beta", "cosmos", "BET", ["beta-main"], None, ts(1), True),
    (3, "gamma", "Gamma", "evm", "GAM", ["gamma-main"], "0xgate3", ts(1), False),
]

TOKENS = [
    # token_id, symbol, denom, decimals, origin_chain_id, is_stable
    (10, "USDX", "uusdx", 6, 1, True),
    (11, "WETH", "weth", 18, 2, False),
]


def transfer(tx, log_index, block_time, src, dst, sender, recipient, denom, amount_raw, status, ingested_at,
             transfer_type="send_token", fee_raw=None, deposit_address=None):
    return (tx, log_index, 100, block_time, src, dst, sender, recipient, denom,
            None if amount_raw is None else Decimal(amount_raw), None if fee_raw is None else Decimal(fee_raw),
            transfer_type, deposit_address, status, None, ingested_at)


def price(symbol, observed_at, price_usd, feed="oracle_north"):
    return (symbol, observed_at, price_usd, feed)


def event(event_id, message_id, kind, event_time, chain="alpha", src="alpha", dst="beta", sender="0xCaller",
          details=None, gas_paid_raw=None, tx_hash=None, ingested_at=None):
    return (event_id, message_id, kind, event_time, chain, src, dst, sender, "0xcontract",
            tx_hash or f"tx-{event_id}", None if gas_paid_raw is None else Decimal(gas_paid_raw), details,
            ingested_at or event_time)


def write_tables(spark, folder: str, transfers=(), prices=(), events=(), chains=CHAINS, tokens=TOKENS) -> str:
    """Write the five raw tables as parquet files below ``folder``; return it."""
    tables = {"chains": chains, "tokens": tokens, "token_transfers": transfers, "token_prices": prices,
              "message_events": events}
    for name, rows in tables.items():
        spark.createDataFrame(list(rows), RAW_SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")
    return folder
