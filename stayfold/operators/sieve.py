"""Prefilter a large table, without shuffling it, before a join with a much smaller one.

The smaller side's keys are broadcast as a Bloom filter of bounded size. It allows a few false
positives but no false negatives, so the subsequent join is still exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from stayfold.functions.columns import alias_columns
from stayfold.operators.skew import get_input_bytes

# Maximum number of 64-bit words in the broadcast Bloom filter, stored one per row.
FILTER_WORDS = 2**20
# Building the filter shuffles about as many bytes per key as the narrowest join does per row.
MIN_SIZE_RATIO = 4


def should_prefilter(rows: DataFrame, wanted: DataFrame) -> bool:
    """Return whether ``rows`` has at least ``MIN_SIZE_RATIO`` times the input size of ``wanted``."""
    return get_input_bytes(rows) >= MIN_SIZE_RATIO * get_input_bytes(wanted)


def prefilter_by_key(
    rows: DataFrame, wanted: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key`` may be in ``wanted`` (null-safe) and the rest."""
    hash_sql = f"xxhash64(CAST({key} AS {rows.schema[key].dataType.simpleString()}))"
    word_index_sql = f"({hash_sql} & {FILTER_WORDS - 1})"
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    bloom_df = wanted.groupBy(*alias_columns(_word=word_index_sql)).agg(
        *alias_columns(_bits=f"bit_or({bitmask_sql})")
    )
    joined_df = rows.join(
        broadcast(bloom_df), expr(f"{word_index_sql} = _word"), "left"
    )
    might_match = expr(f"(~nvl(_bits, 0L) & ({bitmask_sql})) = 0")
    return joined_df.filter(might_match).drop(*bloom_df.columns), joined_df.filter(
        ~might_match
    ).drop(*bloom_df.columns)
