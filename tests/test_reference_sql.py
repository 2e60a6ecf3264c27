"""Each job agrees with the reference SQL that states its result (DuckDB over the same tables)."""

import pytest

from conftest import data_dir, duck_rows, rows_of
from jobsight.plans import feed as FD
from jobsight.plans import models as M
from jobsight.plans import postings_sql as S
from jobsight.plans import primitives as B
from jobsight.plans import primitives_sql as BS
from jobsight.streaming.history import posting_history


def _plain(rows):
    out = []
    for r in rows:
        out.append(tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v.tzinfo is not None else v for v in r))
    return sorted(out, key=repr)


BUILDING_BLOCKS = [
    (B.project_columns, BS.PROJECT_COLUMNS_SQL),
    (B.derive_column, S.PARSED_POSTINGS_SQL),
    (B.rename_columns, BS.RENAME_COLUMNS_SQL),
    (B.require_fields, BS.REQUIRE_FIELDS_SQL),
    (B.exclude_value, BS.EXCLUDE_VALUE_SQL),
    (B.filter_equals, BS.FILTER_EQUALS_SQL),
    (B.drop_null_rows, BS.DROP_NULL_ROWS_SQL),
    (B.row_count, BS.ROW_COUNT_SQL),
    (B.describe_columns, S.PROFILE_CLEAN_SQL),
    (B.distinct_rows, BS.DISTINCT_ROWS_SQL),
    (B.group_count, BS.GROUP_COUNT_SQL),
    (B.group_sum, BS.GROUP_SUM_SQL),
    (B.distinct_values, BS.DISTINCT_VALUES_SQL),
    (B.sort_by_count, S.COMPANY_RANKING_SQL),
    (B.sort_by_key, S.YEARS_HISTOGRAM_SQL),
    (B.top_k, BS.TOP_K_SQL),
    (B.split_regex, BS.SPLIT_REGEX_SQL),
    (B.split_delimited, BS.SPLIT_DELIMITED_SQL),
    (B.array_item, BS.ARRAY_ITEM_SQL),
    (B.replace_sentinel, BS.REPLACE_SENTINEL_SQL),
    (B.lenient_int_cast, BS.LENIENT_INT_CAST_SQL),
    (B.label_cast, BS.LABEL_CAST_SQL),
    (B.lowercase, BS.LOWERCASE_SQL),
    (B.row_id, BS.ROW_ID_SQL),
    (B.round_half_ceiling, BS.ROUND_HALF_CEILING_SQL),
    (B.explode_tokens, BS.EXPLODE_TOKENS_SQL),
    (B.drop_empty_tokens, BS.DROP_EMPTY_TOKENS_SQL),
    (B.token_pairs, BS.TOKEN_PAIRS_SQL),
    (B.train_test_split, BS.TRAIN_TEST_SPLIT_SQL),
    (B.assemble_features, BS.ASSEMBLE_FEATURES_SQL),
    (B.linreg_fit, BS.LINREG_FIT_SQL),
]


@pytest.mark.parametrize("job,sql", BUILDING_BLOCKS, ids=[j.__name__ for j, _ in BUILDING_BLOCKS])
def test_building_block_matches_reference_sql(spark, job, sql):
    tables = data_dir("sf0.01")
    assert _plain(rows_of(job(spark, tables))) == _plain(duck_rows(sql, tables))


def test_kmeans_fit_reports_sorted_centres(spark):
    fit = B.kmeans_fit(spark, data_dir("sf0.01")).orderBy("cluster").collect()
    centres = [r["center"] for r in fit]
    assert centres == sorted(centres) and 2 <= len(centres) <= fit[0]["k"]
