"""Management chains against a recursive CTE and hand-built graphs."""

from dossier.plans import hierarchy as H


def test_chains_match_recursive_sql(spark, sf001, odd_dir, compare):
    for d in (sf001, odd_dir):
        compare(H.employee_management_chain_job(spark, d), d, H.EMPLOYEE_MANAGEMENT_CHAIN_SQL)


def test_chain_shapes(spark):
    # Made-up supervisor links: a root chain, a dangling link, a loop and a tail into the loop.
    rows = [(1, None), (2, 1), (3, 2), (4, 3), (5, 99), (6, 5), (7, 8), (8, 7), (9, 7), (10, 10)]
    emp = spark.createDataFrame(rows, "employee_num long, supervisor_num long")
    got = {r["employee_num"]: (r["top_num"], r["depth"], r["ends"]) for r in H.management_chains(emp).collect()}
    assert got[1] == (1, 0, "root") and got[4] == (1, 3, "root")
    assert got[5] == (5, 0, "dangling") and got[6] == (5, 1, "dangling")
    assert got[7] == (None, None, "cycle") and got[9] == (None, None, "cycle") and got[10] == (None, None, "cycle")


def test_long_chain(spark):
    n = 300
    emp = spark.createDataFrame([(i, i - 1 if i > 0 else None) for i in range(n)], "employee_num long, supervisor_num long")
    got = {r["employee_num"]: r["depth"] for r in H.management_chains(emp).collect()}
    assert got == {i: i for i in range(n)}
