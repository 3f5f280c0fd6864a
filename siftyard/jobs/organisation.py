"""Jobs on the organisation hierarchy table of companies, departments, suppliers and employees."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from siftyard.functions.predicates import contains_any_word, in_range
from siftyard.functions.scoring import bool_score, constant_score, value_score
from siftyard.operators.chains import find_roots
from siftyard.operators.relations import (
    validate_parent_links,
    child_hits,
    has_child,
    has_parent,
    with_relation,
)
from siftyard.operators.requests import select_per_request, union_with_labels
from siftyard.plans.concurrency import run_in_parallel
from siftyard.plans.scratch import scratch_folder
from siftyard.sources.tables import read_table
from siftyard.sources.versions import write_version

# Maps each relation to its expected parent relation.
PARENT_RELATIONS = {
    "company": None,
    "department": "company",
    "supplier": "company",
    "employee": "department",
}
# Columns specific to each relation.
RELATION_FIELDS = {
    "company": ["registration_number", "founded_date", "location"],
    "department": ["budget", "floor_number"],
    "supplier": ["contract_type", "supply_categories"],
    "employee": [
        "first_name",
        "age",
        "gender",
        "position",
        "salary",
        "hire_date",
        "skills",
    ],
}
SENIOR_AGE = 50

_KEY = "node_id"


def run_relation_split(org_nodes: DataFrame, output_dir: str) -> DataFrame:
    """Write one table per relation and return the validation status of each node's parent link."""
    nodes = with_relation(org_nodes)

    def write_relation(relation: str) -> None:
        relation_df = nodes.filter(col("relation") == relation)
        output_df = relation_df.select(
            _KEY, "name", "parent_id", *RELATION_FIELDS[relation]
        )
        write_version(output_df, f"{output_dir}/{relation}")

    run_in_parallel(nodes.sparkSession, write_relation, RELATION_FIELDS)
    return validate_parent_links(
        nodes.select(_KEY, "relation", "parent_id"), _KEY, PARENT_RELATIONS
    )


def org_split_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's relation, parent ID and parent link validation status."""
    return run_relation_split(
        read_table(spark, data_dir, "org_nodes"), scratch_folder(spark)
    )


def employees_by_parent_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees whose department matches by ID, exact name or a word in its name."""
    departments = _read_relation(spark, data_dir, "department")
    scores = {
        "by_id": constant_score(col(_KEY) == "N000000000002"),
        "by_name": value_score(departments, "name", "Development"),
        "by_word": constant_score(contains_any_word("name", "sales")),
    }
    projections = {request: {"score": score} for request, score in scores.items()}
    matches = select_per_request(
        departments, [_KEY, "name", "budget"], projections
    ).dropna(subset="score")
    return has_parent(
        _read_relation(spark, data_dir, "employee"), matches, _KEY
    ).selectExpr(
        "parent.request",
        "node_id AS employee_id",
        "name AS employee_name",
        "parent_id AS department_id",
        "parent.name AS department_name",
        "parent.budget",
        "parent.score",
    )


def departments_by_child_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find departments with one to five senior employees and sum those employees' scores."""
    departments = _read_relation(spark, data_dir, "department")
    matches = has_child(
        departments,
        _score_senior_employees(spark, data_dir),
        _KEY,
        max_children=5,
        score="score",
    )
    return matches.selectExpr(
        "node_id AS department_id", "name", "matching_children", "score"
    )


def department_inner_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's top three senior employees by score and its total match count."""
    departments = _read_relation(spark, data_dir, "department")
    hits = child_hits(
        departments,
        _score_senior_employees(spark, data_dir),
        _KEY,
        [desc("score"), _KEY],
    )
    return hits.selectExpr(
        "parent_id AS department_id",
        "rank",
        "node_id AS employee_id",
        "age",
        "score",
        "total_matches",
    )


def parents_by_descendant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies with an employee named Quinelva, and R&D departments with any employees."""
    companies, departments, employees = (
        _read_relation(spark, data_dir, name)
        for name in ("company", "department", "employee")
    )
    matched_departments = has_child(
        departments, employees.filter("first_name = 'Quinelva'"), _KEY
    )
    research_departments = departments.filter("name = 'Research and Development'")
    results = {
        "company_of_employee": has_child(companies, matched_departments, _KEY),
        "staffed_department": has_child(research_departments, employees, _KEY),
    }
    return union_with_labels(results).select("request", _KEY, "name")


def org_root_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each node's root, a routing key for storing and querying a whole tree together."""
    return find_roots(
        with_relation(read_table(spark, data_dir, "org_nodes")), _KEY, "parent_id"
    )


def _read_relation(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return with_relation(read_table(spark, data_dir, "org_nodes")).filter(
        col("relation") == name
    )


def _score_senior_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees aged 50 or over with a base score of 1, boosted when gender is "M"."""
    employees = _read_relation(spark, data_dir, "employee")
    is_senior = in_range("age", start=SENIOR_AGE)
    gender_score = value_score(employees, "gender", "M")
    score = bool_score(must=[constant_score(is_senior)], should=[gender_score])
    return employees.filter(is_senior).withColumn("score", score)
