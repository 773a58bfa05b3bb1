"""Contract tests for the warehouse implementations."""

from datetime import date

import pytest
from weirflow.declarations import DeclaredTable, generated_key, optional, required
from weirflow.frames import create_local_dataframe
from weirflow.operators.schemas import plan_migration
from weirflow.sinks.catalog_warehouse import CatalogWarehouse
from weirflow.sinks.parquet_warehouse import ParquetWarehouse

NOTES_TABLE = DeclaredTable("notes", (generated_key(), required("text")))
WIDER_NOTES_TABLE = DeclaredTable(
    "notes", (required("order", "INTEGER"), optional("text"), optional("a.b c"))
)
OTHER_TABLE = DeclaredTable("aside", (optional("text", "INTEGER"),))


@pytest.fixture
def files(spark, tmp_path):
    return ParquetWarehouse(spark, str(tmp_path))


@pytest.fixture
def catalog(spark, namespace):
    return CatalogWarehouse(spark, namespace)


@pytest.fixture(params=["files", "database", "catalog"])
def warehouse(request):
    return request.getfixturevalue(request.param)


def notes(spark, *texts):
    return create_local_dataframe(spark, [(text,) for text in texts], "text string")


def test_parquet_warehouse_rejects_schema_mismatch_and_unknown_table(spark, files):
    files.reconcile(OTHER_TABLE)
    with pytest.raises(ValueError, match="text"):
        files.append("aside", notes(spark, "no number"), "load")
    with pytest.raises(KeyError, match="notes"):
        files.read("notes")


def test_parquet_warehouse_rejects_folder_with_unrelated_files(files, tmp_path):
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes" / "letter.txt").touch()
    with pytest.raises(FileExistsError):
        files.reconcile(NOTES_TABLE)


@pytest.mark.parametrize("name", ["", "..", "_hidden", "a/b", "a*"])
def test_parquet_warehouse_rejects_hidden_or_path_unsafe_table_names(files, name):
    with pytest.raises(ValueError, match="name of a folder"):
        files.ensure(name, NOTES_TABLE.schema)
