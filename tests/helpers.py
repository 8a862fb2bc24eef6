"""Small builders for test inputs."""

import datetime as dt

from pyspark.sql import types as T

from poststream import schemas

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """A UTC instant from ``YYYY-MM-DD HH:MM:SS[.ffffff]``."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def messages(spark, rows):
    """A message log from ``(message_id, publish_time, received_at, value_bytes, attributes)``."""
    full = [(m, p, r, v, a if a is not None else {}, None) for (m, p, r, v, a) in rows]
    return spark.createDataFrame(full, schemas.POST_MESSAGES)


def naive_utc(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def rows_as_tuples(df, order=None):
    out = [tuple(naive_utc(x) for x in r) for r in df.collect()]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))
