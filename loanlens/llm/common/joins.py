"""Join helpers that use broadcasts and Bloom filters to avoid shuffling text unnecessarily."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from loanlens.llm.common.bloom import might_contain, build_bloom_filter
from loanlens.operators.joins import fits_broadcast


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is small enough."""
    return broadcast(df) if fits_broadcast(df) else df


def semi_join(df: DataFrame, keys_df: DataFrame, *join_keys: Column) -> DataFrame:
    """Return the rows whose ``join_keys`` match a row of ``keys_df``, using null-safe equality.

    ``keys_df`` must be materialized and have one column per join key.
    """
    if fits_broadcast(keys_df):
        return _join_on_keys(df, broadcast(keys_df), join_keys, "left_semi")
    return _join_on_keys(
        df.where(_might_contain_key(keys_df, join_keys)),
        keys_df,
        join_keys,
        "left_semi",
    )


def anti_join(df: DataFrame, keys_df: DataFrame, *join_keys: Column) -> DataFrame:
    """Return the rows that ``semi_join`` excludes. Bloom filter negatives skip the shuffle."""
    if fits_broadcast(keys_df):
        return _join_on_keys(df, broadcast(keys_df), join_keys, "left_anti")
    is_candidate = _might_contain_key(keys_df, join_keys)
    return df.where(~is_candidate).union(
        _join_on_keys(df.where(is_candidate), keys_df, join_keys, "left_anti")
    )


def _might_contain_key(keys_df: DataFrame, join_keys: tuple[Column, ...]) -> Column:
    return might_contain(
        build_bloom_filter(keys_df.select(xxhash64(*keys_df.columns))),
        xxhash64(*join_keys),
    )


def _join_on_keys(
    df: DataFrame, keys_df: DataFrame, join_keys: tuple[Column, ...], how: str
) -> DataFrame:
    conditions = [
        key.eqNullSafe(keys_df[name])
        for key, name in zip(join_keys, keys_df.columns, strict=True)
    ]
    return df.join(keys_df, conditions, how)
