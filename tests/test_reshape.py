"""Test unpivoting DataFrames from wide to long format."""

import re

from staycast.operators.reshape import stack_values
from staycast.sources.workspace import checkpoint
from tests.support.comparison import collect_sorted


def test_stack_values_unpivots_wide_table_with_whole_stage_codegen(spark, capsys):
    wide_df = checkpoint(
        spark.range(1).selectExpr(*(f"nullif(id + {n}, 7) AS c{n}" for n in range(150)))
    )
    long_df = stack_values(wide_df, wide_df.columns, "BIGINT")
    assert sorted(collect_sorted(long_df)) == [(n, n) for n in range(150) if n != 7]
    long_df.explain()
    assert re.search(r"\*\(\d+\) Generate", capsys.readouterr().out)
    assert stack_values(wide_df, [], "BIGINT").isEmpty()
