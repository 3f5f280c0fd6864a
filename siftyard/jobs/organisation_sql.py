"""DuckDB SQL equivalents of the organisation jobs."""

from siftyard.jobs.shared_sql import has_word, idf

_RELATIONS = """
node AS (SELECT *, join_field.name AS relation, join_field.parent AS parent_id FROM org_nodes),
company AS (SELECT * FROM node WHERE relation = 'company'),
department AS (SELECT * FROM node WHERE relation = 'department'),
employee AS (SELECT * FROM node WHERE relation = 'employee')"""


def _value_idf(table: str, column: str, value: str) -> str:
    doc_freq = f"count(*) FILTER ({column} = '{value}')"
    return f"(SELECT {idf(f'count({column})', doc_freq)} FROM {table})"


ORG_SPLIT_RELATIONS = f"""WITH {_RELATIONS}
SELECT n.node_id, n.relation, n.parent_id, CASE
    WHEN coalesce(n.relation, '') NOT IN ('company', 'department', 'supplier', 'employee')
        THEN 'unknown_relation'
    WHEN n.parent_id IS NULL THEN if(n.relation = 'company', 'root', 'no_parent')
    WHEN p.node_id IS NULL THEN 'absent_parent'
    WHEN n.relation = 'employee' AND p.relation = 'department' THEN 'ok'
    WHEN n.relation IN ('department', 'supplier') AND p.relation = 'company' THEN 'ok'
    ELSE 'wrong_parent' END AS link
FROM node n LEFT JOIN node p ON p.node_id = n.parent_id
"""

EMPLOYEES_BY_PARENT_MATCH = f"""WITH {_RELATIONS},
hit AS (
    SELECT *, 'by_id' AS request, 1::DOUBLE AS score FROM department WHERE node_id = 'N000000000002'
    UNION ALL
    SELECT *, 'by_name', {_value_idf("department", "name", "Development")}
    FROM department WHERE name = 'Development'
    UNION ALL
    SELECT *, 'by_word', 1 FROM department WHERE {has_word("name", "sales")}
)
SELECT request, e.node_id AS employee_id, e.name AS employee_name, d.node_id AS department_id,
       d.name AS department_name, d.budget, score
FROM employee e JOIN hit d ON d.node_id = e.parent_id
"""

_SENIOR_EMPLOYEES = f"""
SELECT d.node_id AS department_id, d.name, e.node_id AS employee_id, e.age,
       1 + if(e.gender = 'M', {_value_idf("employee", "gender", "M")}, 0) AS score
FROM employee e JOIN department d ON d.node_id = e.parent_id WHERE e.age >= 50"""

DEPARTMENTS_BY_CHILD_MATCH = f"""WITH {_RELATIONS}
SELECT department_id, name, count(*) AS matching_children, sum(score) AS score
FROM ({_SENIOR_EMPLOYEES}) GROUP BY ALL HAVING count(*) <= 5
"""

DEPARTMENT_INNER_HITS = f"""WITH {_RELATIONS}
SELECT department_id,
       row_number() OVER (PARTITION BY department_id ORDER BY score DESC, employee_id)::INT AS rank,
       employee_id, age, score, count(*) OVER (PARTITION BY department_id) AS total_matches
FROM ({_SENIOR_EMPLOYEES}) QUALIFY rank <= 3
"""

PARENTS_BY_DESCENDANT = f"""WITH {_RELATIONS}
SELECT 'company_of_employee' AS request, node_id, name FROM company
WHERE node_id IN (
    SELECT parent_id FROM department
    WHERE node_id IN (SELECT parent_id FROM employee WHERE first_name = 'Quinelva'))
UNION ALL
SELECT 'staffed_department', node_id, name FROM department
WHERE name = 'Research and Development' AND node_id IN (SELECT parent_id FROM employee)
"""

ORG_ROOT_ROUTING = f"""WITH RECURSIVE {_RELATIONS},
reached AS (
    SELECT node_id, if(parent_id IS NULL, 'rooted', 'broken') AS status,
           if(parent_id IS NULL, node_id, NULL) AS root_id, if(parent_id IS NULL, 0, NULL) AS depth
    FROM node WHERE parent_id IS NULL OR parent_id NOT IN (SELECT node_id FROM node)
    UNION ALL
    SELECT node.node_id, status, root_id, depth + 1
    FROM node JOIN reached ON node.parent_id = reached.node_id
)
SELECT node_id, coalesce(status, 'loop') AS status, root_id, depth
FROM node LEFT JOIN reached USING (node_id)
"""
