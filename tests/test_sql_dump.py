"""Restoring tables from a text dump, on statements written by hand for the test."""

import pytest
from pyspark.errors import PySparkException

from marquee.sources.sql_dump import column_profile, dump_rows, restore_dump

HEAD = "-- MySQL dump\n/*!40101 SET NAMES utf8 */;\nCREATE TABLE `app_settings` (\n  `setting_key` varchar(9)\n);\n"
ROWS = (r"INSERT INTO `app_settings` VALUES ('a','x),(\'1\',\"2\"); INSERT','2027-01-10 10:00:00.5'),"
        r"('b\\','\\n\n\\\'\r\0','2027-01-10 10:00:00'),('NULL',NULL,'2027-01-10 10:00:00'),('','','2027-01-10 10:00:00');")


def write(folder, text):
    folder.mkdir()
    (folder / "dump.sql").write_text(text, newline="")
    return str(folder)


def test_text_comes_back_exactly(spark, tmp_path):
    long = "INSERT INTO `app_settings` VALUES ('long','" + "é\\'" * 200_000 + "','2027-01-10 10:00:00');"
    path = write(tmp_path / "dump", HEAD + ROWS + "\n" + long + "\nUNLOCK TABLES;\n")
    tables = restore_dump(spark, path, str(tmp_path / "run"), ["app_settings", "movie_genres"])
    found = {r.setting_key: r.setting_value for r in tables.app_settings.collect()}
    assert found == {"a": "x),('1',\"2\"); INSERT", "b\\": "\\n\n\\'\r\0", "NULL": None, "": "", "long": "é'" * 200_000}
    profile = {(r.table_name, r.column_name): r[2:] for r in column_profile(tables, ["app_settings", "movie_genres"]).collect()}
    assert profile["app_settings", "setting_value"] == (5, 1, 4, sum(map(len, filter(None, found.values()))))
    assert profile["app_settings", "updated_at"] == (5, 0, 2, None)
    assert profile["movie_genres", "genre_name"] == (0, 0, 0, 0) and profile["movie_genres", "movie_id"][3] is None


def test_statements_are_searched_for_rows_only(spark, tmp_path):
    plan = dump_rows(spark, write(tmp_path / "dump", HEAD + ROWS))._jdf.queryExecution().optimizedPlan().toString()
    # One search finds the rows and another the values in them; none goes over whole statements besides.
    assert plan.count("regexp_extract_all") == 2 and "regexp_replace" not in plan


@pytest.mark.parametrize("bad", ["('a','b','c');", "INSERT INTO `app_settings` VALUES ;", ROWS + "x", ROWS.replace("),(", ") (")])
def test_a_statement_with_anything_else_in_it_fails(spark, tmp_path, bad):
    with pytest.raises(PySparkException):
        dump_rows(spark, write(tmp_path / "dump", HEAD + bad + "\n")).collect()


@pytest.mark.parametrize("cut", [-1, -2, -9, 60])
def test_a_statement_that_is_cut_off_fails(spark, tmp_path, cut):
    with pytest.raises(PySparkException):
        dump_rows(spark, write(tmp_path / "dump", HEAD + ROWS[:cut] + "\n")).collect()
