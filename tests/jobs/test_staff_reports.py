from datetime import date

from siftyard.jobs import staff_reports
from siftyard.sources.csv_files import write_csv
from tests.support import assert_rows, get_executed_plan, make_table

AS_OF = date(2025, 1, 1)


def make_employees(spark, *rows):
    rows_with_ids = ({"record_id": f"r{index}"} | row for index, row in enumerate(rows))
    return make_table(spark, "employee_records", *rows_with_ids)


def read_csv_lines(directory):
    return [
        line
        for path in directory.glob("*.csv")
        for line in path.read_text().splitlines()
    ]


def test_ranks_salaries_before_filtering_by_rating(spark):
    rows = [
        {"department": "A", "salary": salary, "last_rating": "Fair"}
        for salary in range(2, 11)
    ]
    for salary in (1, 1, 0, None):
        rows.append({"department": "A", "salary": salary, "last_rating": "Exceptional"})
    rows.append({"last_rating": "Exceeds Expectations", "projects_completed": 3})
    report = staff_reports.top_performer_report(make_employees(spark, *rows))
    assert_rows(report, [("A", 2, 1.0, 1, None, None), (None, 1, None, None, 3.0, 3)])


def test_tied_salaries_share_quartile_but_split_across_tiles(spark):
    employees_df = make_employees(
        spark, *[{"department": "A", "salary": 5, "projects_completed": 1}] * 6
    )
    tiles_df = staff_reports.salary_tile_report(employees_df).select(
        "salary_tile", "total_projects"
    )
    assert_rows(tiles_df, [(1, 2), (2, 2), (3, 1), (4, 1)])
    tiers_df = staff_reports.salary_quartile_report(employees_df).select(
        "salary_tier", "total_projects"
    )
    assert_rows(tiers_df, [("Q1", 6), ("Q2", 0), ("Q3", 0), ("Q4", 0)])


def test_department_without_salaries_has_four_empty_quartiles(spark):
    report = staff_reports.salary_quartile_report(
        make_employees(spark, {"department": "A"}, {})
    )
    assert_rows(
        report, [("A", f"Q{tier}", None, None, 0, None, None) for tier in (1, 2, 3, 4)]
    )


def test_rerun_overwrites_reports(spark, tmp_path):
    for department in ("Old", 'New, "quoted"'):
        row = {"department": department, "salary": 10, "join_date": "2024-12-22"}
        write_csv(make_employees(spark, row), f"{tmp_path}/export", mode="overwrite")
        result_df = staff_reports.run_report_suite(
            spark, f"{tmp_path}/export", f"{tmp_path}/out", AS_OF
        )
    assert len(list((tmp_path / "out").iterdir())) == 5
    assert read_csv_lines(tmp_path / "out/retention_analysis") == [
        "department,mean_tenure_days,min_tenure_days,max_tenure_days,employee_count,mean_salary",
        '"New, ""quoted""",10.0,10,10,1,10.0',
    ]
    assert ("performance_metrics", department, "1", 1) in result_df.collect()


def test_adult_count_reads_and_writes_csv(spark, tmp_path):
    input_path = tmp_path / "people.csv"
    input_path.write_text(
        "name,age,gender\nOna,19,F\nPia,44,F\nRuy,18,M\nSam,70,\nTom,,M\n"
    )
    counts_df = staff_reports.run_adult_count(spark, str(input_path), f"{tmp_path}/out")
    assert_rows(counts_df, [("F", 2), (None, 1)])
    assert sorted(read_csv_lines(tmp_path / "out")) == [",1", "F,2"]


def test_report_prunes_unused_columns(spark, tiny_sample_dir):
    plan = get_executed_plan(
        staff_reports.salary_by_department_level(spark, tiny_sample_dir)
    )
    assert (
        "ReadSchema: struct<department:string,experience_level:string,salary:int>"
        in plan
    )
