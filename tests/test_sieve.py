import pytest

from stayfold.operators import sieve
from stayfold.sources.tables import REWRITE_BYTES_SETTING, Table
from tests.support import assert_same_rows, values


@pytest.mark.parametrize("words", [1, sieve.FILTER_WORDS])
def test_prefilter_has_no_false_negatives_at_any_filter_size(spark, monkeypatch, words):
    monkeypatch.setattr(sieve, "FILTER_WORDS", words)
    df = spark.range(2000).selectExpr("nullif(id % 1000, 0) AS key", "id")
    keys_df = spark.range(40).selectExpr("int(nullif(id % 20, 0)) AS key")
    candidates_df, excluded_df = sieve.prefilter_by_key(df, keys_df, "key")
    assert excluded_df.filter("nvl(key, 0) < 20").isEmpty()
    assert_same_rows(candidates_df.union(excluded_df), df)


def test_large_table_lookup_filters_out_unrequested_keys(spark, tmp_path, configure):
    configure(REWRITE_BYTES_SETTING, 0)
    table = Table(spark, str(tmp_path), ["key"])
    for step, size in enumerate([5000, 1000]):
        table.upsert(
            spark.range(size).selectExpr("id AS key", f"{step} AS value"), step
        )
    result = table.read(keys_of=spark.sql("VALUES (7), (4000) AS t(key)"), by_key=True)
    assert values(result, "key", "value") == [(7, 1), (4000, 0)]
