"""Employee and department tables: joins, a filtered report and a JSON round trip.

Employees and departments are derived from the ``customer`` and ``nation``
tables, so the jobs grow with them.  Joins carry no hint: adaptive execution
broadcasts the department side only when its measured size is under the
broadcast threshold and otherwise keeps a sort-merge join.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import work_path
from quarry.sources.tables import read_table

EMPLOYEE_SCHEMA_COLUMNS = ["id", "name", "age", "salary", "deptid"]


def employees_from_customers(customer: DataFrame) -> DataFrame:
    """id, name, age, salary and text department id for each customer row."""
    return customer.select(
        F.col("c_custkey").alias("id"), F.col("c_name").alias("name"),
        (F.lit(20) + F.pmod(F.col("c_custkey"), F.lit(41))).cast("long").alias("age"),
        (F.lit(20000) + F.lit(5) * F.floor("c_acctbal")).cast("long").alias("salary"),
        (F.lit(100) * F.col("c_nationkey")).cast("string").alias("deptid"))


def departments_from_nations(nation: DataFrame) -> DataFrame:
    """Departments: nations with key below 20, id as text of 100 * key."""
    return nation.filter(F.col("n_nationkey") < 20).select(
        (F.lit(100) * F.col("n_nationkey")).cast("string").alias("dept_id"),
        F.col("n_name").alias("dept_name"))


def employees(spark: SparkSession, base_dir: str) -> DataFrame:
    return employees_from_customers(read_table(spark, base_dir, "customer"))


def departments(spark: SparkSession, base_dir: str) -> DataFrame:
    return departments_from_nations(read_table(spark, base_dir, "nation"))


def employee_department_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees with their department name; unknown departments drop out (inner join)."""
    emp = employees(spark, base_dir)
    dept = departments(spark, base_dir)
    return (emp.join(dept, emp["deptid"] == dept["dept_id"], "inner")
               .select("id", "name", "age", "salary", "deptid", "dept_name"))


def department_salary_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """For employees over 30: head count, average salary and oldest age per department.

    The age filter is written before the join; Catalyst would push it there
    anyway, so the join only sees the rows that count.
    """
    emp = employees(spark, base_dir).filter(F.col("age") > 30)
    dept = departments(spark, base_dir)
    return (emp.join(dept, emp["deptid"] == dept["dept_id"], "inner")
               .groupBy("dept_name")
               .agg(F.count(F.lit(1)).alias("employees"), F.avg("salary").alias("avg_salary"),
                    F.max("age").alias("max_age")))


def json_roundtrip(emp: DataFrame, out_dir: str) -> DataFrame:
    """Write employees as JSON Lines and read them back with inferred types."""
    path = os.path.join(out_dir, "employees_json")
    emp.write.mode("errorifexists").json(path)
    back = emp.sparkSession.read.json(path)
    return back.select(*EMPLOYEE_SCHEMA_COLUMNS)


def employee_json_roundtrip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Employees after a JSON Lines write and an inferred-schema read."""
    out_dir = out_dir or work_path(spark, "employee_json_roundtrip")
    return json_roundtrip(employees(spark, base_dir), out_dir)


# --------------------------------------------------------- SQL oracles

_EMPLOYEES_CTE_SQL = """
WITH emp AS (
  SELECT c_custkey AS id, c_name AS name, CAST(20 + c_custkey % 41 AS BIGINT) AS age,
         CAST(20000 + 5 * floor(c_acctbal) AS BIGINT) AS salary,
         CAST(100 * c_nationkey AS VARCHAR) AS deptid
  FROM customer
), dept AS (
  SELECT CAST(100 * n_nationkey AS VARCHAR) AS dept_id, n_name AS dept_name
  FROM nation WHERE n_nationkey < 20
)
"""

EMPLOYEE_DEPARTMENT_JOIN_SQL = _EMPLOYEES_CTE_SQL + """
SELECT id, name, age, salary, deptid, dept_name FROM emp JOIN dept ON deptid = dept_id
"""

DEPARTMENT_SALARY_REPORT_SQL = _EMPLOYEES_CTE_SQL + """
SELECT dept_name, count(*) AS employees, avg(salary) AS avg_salary, max(age) AS max_age
FROM emp JOIN dept ON deptid = dept_id WHERE age > 30 GROUP BY dept_name
"""

EMPLOYEE_JSON_ROUNDTRIP_SQL = _EMPLOYEES_CTE_SQL + "SELECT id, name, age, salary, deptid FROM emp"
