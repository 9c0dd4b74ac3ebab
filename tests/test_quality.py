from tests.support import assert_same_rows, read_table, collect_rows, write_dataset
from tripweave.quality import checks, quarantine
from tripweave.quality.jobs import (
    join_fanout_audit,
    model_column_tests,
    quarantine_stop_times,
)
from tripweave.storage.store import TableStore

CHECKS = [
    checks.not_null("code"),
    checks.unique("code"),
    checks.unique("size"),
    checks.in_set("code", "a"),
    checks.between("size", 1, 2),
    checks.row_count(1, 6),
]


def test_nulls_violate_only_not_null_and_bounds_are_inclusive(spark):
    rows = [("a", 1), ("a", 2), ("a", 3), ("a ", None), (None, None), (None, None)]
    assert_same_rows(
        checks.evaluate(spark.createDataFrame(rows, "code string, size int"), CHECKS),
        [
            ("not_null", "code", 6, 2, None, False),
            ("unique", "code", 6, 3, 1, False),
            ("unique", "size", 6, 0, 0, True),
            ("in_set", "code", 6, 1, None, False),
            ("between", "size", 6, 1, None, False),
            ("row_count", "*", 6, None, None, True),
        ],
    )


def test_empty_table_fails_only_row_count_check(spark):
    results_df = checks.evaluate(
        spark.createDataFrame([], "code string, size int"), CHECKS
    )
    assert [row[-1] for row in collect_rows(results_df)] == [True] * 5 + [False]


def test_column_tests_and_fanout_audit_handle_fact_too_large_to_materialize(
    spark, tmp_path
):
    data_dir = write_dataset(
        tmp_path,
        raw_stops=[("S", str(n), None, None) for n in range(10_000)],
        raw_trips=[(None, None, "T", str(n), None) for n in range(10_000)],
        raw_stop_times=[("T", None, None, "S", 1)] * 10_000,
    )
    failed_df = model_column_tests(spark, data_dir).filter(
        "model = 'fct_trip_stops' AND NOT passed"
    )
    assert collect_rows(failed_df.select("column_name", "failures")) == [
        ("route_id", 10**12)
    ]
    assert collect_rows(join_fanout_audit(spark, data_dir)) == [
        ("T", 10_000, 10**12, True, True, False)
    ]


def test_union_of_clean_and_quarantined_rows_equals_input(spark, mixed, tmp_path):
    quarantined_df = quarantine_stop_times(spark, mixed, tmp_path).drop("reason")
    clean_rows = collect_rows(TableStore(spark, tmp_path).read(quarantine.CLEAN))
    input_rows = [
        (trip, stop, seq, arr, dep)
        for trip, arr, dep, stop, seq, _ in read_table(mixed, "raw_stop_times")
    ]
    assert_same_rows(clean_rows + collect_rows(quarantined_df), input_rows)
    assert len({(trip, seq) for trip, _, seq, _, _ in clean_rows}) == len(clean_rows)
