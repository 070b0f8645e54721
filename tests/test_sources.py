import json
import os
from unittest.mock import patch
from xml.etree import ElementPath

import pytest

from stallbook.sources import cost_files
from stallbook.sources.inputs import COST_FILES, ML_SHIPMENTS
from stallbook.sources.landing import Landing
from stallbook.sources.workbook import read_cost_cells
from tests.builders import parse_utc, make_workbook
from tests.helpers import collect_sorted_tuples


def test_missing_input_is_empty_but_missing_folder_raises(spark, tmp_path):
    shipments_df = Landing(spark, str(tmp_path)).read(ML_SHIPMENTS)
    assert dict(shipments_df.dtypes) == ML_SHIPMENTS.columns and shipments_df.isEmpty()
    with pytest.raises(FileNotFoundError):
        Landing(spark, str(tmp_path / "mistyped"))


def test_read_bulk_folder_derives_tenant_from_subfolder(spark, tmp_path):
    path = tmp_path / "Loja Nova" / "prices.xlsx"
    path.parent.mkdir()
    path.write_bytes(make_workbook([["sku", "preco_custo"]]))
    path.with_name("notes.txt").write_text("not a workbook")
    path.with_name("~$prices.xlsx").write_text("a made-up lock file")
    os.utime(path, (86_400, 86_400))
    files_df = cost_files.read_bulk_folder(spark, str(tmp_path))
    assert dict(files_df.dtypes) == COST_FILES.columns
    [(tenant, saved_at)] = collect_sorted_tuples(files_df, "tenant", "saved_at")
    assert (tenant, saved_at.timestamp()) == ("loja nova", 86_400)


@pytest.mark.parametrize("shared_strings", [True, False])
def test_xpath_search_count_is_independent_of_row_count(shared_strings):
    def count_xpath_searches(n_rows):
        content = make_workbook(
            [["sku", "custo"], *[[f"S{n}", n] for n in range(n_rows)]], shared_strings
        )
        with patch.object(
            ElementPath, "iterfind", wraps=ElementPath.iterfind
        ) as iterfind_spy:
            assert read_cost_cells(content, "custo") == (
                "ok",
                [(n + 2, f"S{n}", str(n)) for n in range(n_rows)],
            )
        return iterfind_spy.call_count

    assert count_xpath_searches(100) == count_xpath_searches(1)
