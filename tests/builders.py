"""Builders for small synthetic test inputs."""

import json
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickcast.models.specs import BoostingSpec, ForestSpec, Logistic
from wickcast.schema import CANDLE_SCHEMA, FEATURES, INTEGER_FEATURES, LABEL

START_EPOCH_SECONDS = 1_704_067_200
INTERVAL_SECONDS = 900
MICROS_PER_SECOND = 1_000_000
# Small models for testing the code around training. Each boosting round takes several Spark jobs.
FAST_CLASSIFIERS = (Logistic(), ForestSpec(trees=20), BoostingSpec(trees=5))


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dicts.

    Missing columns are NULL. Timestamps are given as epoch microseconds.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def table(spark: SparkSession, schema: str, rows: Iterable[dict | tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_candle(
    place: int, close: float, symbol: str = "AAA", **overrides: object
) -> dict:
    """Build the 15-minute candle at index ``place`` in its series, opening 1 below ``close``."""
    ts = overrides.get("ts", START_EPOCH_SECONDS + place * INTERVAL_SECONDS)
    return {
        "arrival_id": place,
        "symbol": symbol,
        "interval_name": "15m",
        "ts": ts,
        "iso": ts * MICROS_PER_SECOND,
        "open": close - 1.0,
        "high": float(close),
        "low": close - 1.0,
        "close": float(close),
        "volume": 10.0,
        "trades": 3,
        "received_at": (ts + INTERVAL_SECONDS) * MICROS_PER_SECOND,
        **overrides,
    }


def candles(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return table(spark, CANDLE_SCHEMA, rows)


def make_mean_reverting_candles(
    count: int, symbol: str = "AAA", seed: int = 0
) -> list[dict]:
    """Generate candles whose price reverts to a mean of 100."""
    rng = np.random.default_rng(seed)
    deviation = 0.0
    rows = []
    for index in range(count):
        open_price = 100 + deviation
        deviation = 0.9 * deviation + rng.normal()
        close_price = 100 + deviation
        high = max(open_price, close_price) + rng.random()
        low = min(open_price, close_price) - rng.random()
        volume = float(rng.integers(1, 1000))
        rows.append(
            make_candle(
                index,
                close_price,
                symbol,
                open=open_price,
                high=high,
                low=low,
                volume=volume,
            )
        )
    return rows


def to_api_kline(candle: dict) -> list:
    """Convert a candle to the exchange API's kline format."""
    ohlcv = [str(candle[name]) for name in ("open", "high", "low", "close", "volume")]
    return [candle["ts"] * 1000, *ohlcv, 0, "0", candle["trades"], "0", "0", "0"]


def make_page(
    page_id: int, body: str | Sequence | None, symbol: str = "AAA", **overrides: object
) -> dict:
    return {
        "page_id": page_id,
        "symbol": symbol,
        "interval_name": "15m",
        "start_ms": START_EPOCH_SECONDS * 1000,
        "end_ms": (START_EPOCH_SECONDS + 1000 * INTERVAL_SECONDS) * 1000,
        "fetched_at": (START_EPOCH_SECONDS + 2000 * INTERVAL_SECONDS)
        * MICROS_PER_SECOND,
        "http_status": 200,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
        **overrides,
    }


def synthetic_log_odds(x: Mapping[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the linear and nonlinear log-odds terms used by ``make_synthetic_samples``."""
    return 2 * x["rsi"] - 1.5 * x["window_return"], 2 * (np.abs(x["macd"]) - 0.8)


def make_synthetic_samples(
    count: int, symbol: str = "AAA", seed: int = 0, sign: int = 1
) -> pa.Table:
    """Generate samples whose label depends on three features, one of them nonlinearly.

    As in real data, one feature duplicates another, one is constant and one has a large offset.
    """
    rng = np.random.default_rng(seed)
    x = dict(zip(FEATURES, rng.normal(size=(len(FEATURES), count))))
    margin = sign * sum(synthetic_log_odds(x))
    x |= {
        "window_close": x["close"],
        "ma7": np.full(count, 0.1),
        "volume": x["volume"] + 1e7,
    }
    x |= {name: (x[name] > 0).astype(np.int32) for name in INTEGER_FEATURES}
    return pa.table(
        {
            "symbol": [symbol] * count,
            "interval_name": ["15m"] * count,
            "ts": START_EPOCH_SECONDS + INTERVAL_SECONDS * np.arange(count),
            **x,
            LABEL: (rng.logistic(size=count) < margin + 0.5).astype(np.int32),
        }
    )
