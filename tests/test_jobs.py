"""Jobs with locations: checks before work, merges that are idempotent, CSV round trips."""

import pytest
from pyspark.sql import functions as F
from tipoff.plans import gamelog
from tipoff.session import new_folder
from tipoff.sources import versions
from tipoff.sources.tables import read_table
from tipoff.sources.versions import read_version
from tipoff.testing.compare import diff_rows

from tests.conftest import data_dir


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_a_job_that_dies_while_writing_leaves_the_old_table(spark, tmp_path):
    table = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        versions.read_version(spark, table)
    versions.replace_table(spark.range(5), table)
    fails = F.udf(lambda i: 1 // (i - 7), "long")
    for write in (versions.replace_table, versions.append_rows):
        with pytest.raises(Exception, match="ZeroDivisionError"):
            write(spark.range(0, 10, 1, 4).select(fails("id").alias("id")), table)
        assert sorted(r.id for r in versions.read_version(spark, table).collect()) == [0, 1, 2, 3, 4]
    old = versions.read_version(spark, table)
    versions.append_rows(spark.range(5, 7), table)
    assert versions.read_version(spark, table).count() == 7 and old.count() == 5
    versions.replace_table(spark.range(0), table)
    assert versions.read_version(spark, table).count() == 0 and [v.version for v in versions.list_versions(spark, table)] == [1, 2, 3]


def test_settling_the_ledger_again_changes_no_outcome(spark):
    tables, ledger = data_dir("sf0.001"), new_folder(spark, "test-ledger")
    versions.replace_table(read_table(spark, tables, "model_scores"), ledger)
    first = gamelog.settle_score_ledger(spark, tables, ledger)
    assert first.where("status = 'settled'").count() > 0
    written = _rows(versions.read_version(spark, ledger))
    second = gamelog.settle_score_ledger(spark, tables, ledger)
    assert second.where("status = 'settled'").isEmpty() and not diff_rows(written, _rows(versions.read_version(spark, ledger)))
    assert not diff_rows(written, _rows(first.drop("status")))
