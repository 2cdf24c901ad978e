import tracemalloc

import pytest

from peerlens.sources.workbooks import (
    to_grid,
    choose_sheet,
    list_cells,
    read_first_sheets,
    read_report_sheets,
)
from peerlens.sources.xlsx import Workbook
from tests.support.inputs import make_text_rows_xml, make_xlsx
from tests.support.results import collect_sorted_values


def test_cells_preserve_type_raw_text_and_position():
    shared_strings_xml = '<si><r><t>Two </t></r><r><rPr><b/></rPr><t>runs &amp; more</t></r><rPh sb="0"><t>hint</t></rPh></si>'
    rows_xml = (
        '<row r="2"><c r="B2" t="s"><v>0</v></c><c><v>2025.0</v></c><c r="D2" s="3"/></row>'
        '<row><c t="b"><v>1</v></c><c t="e"><f>1/0</f><v>#DIV/0!</v></c><c t="str"><f>A1</f><v> N/A</v></c></row>'
    )
    assert Workbook(make_xlsx({"Sheet": rows_xml}, shared_strings_xml)).rows(0) == [
        (1, [1, 2], ["text", "number"], ["Two runs & more", "2025.0"]),
        (2, [0, 1, 2], ["boolean", "error", "text"], ["1", "#DIV/0!", " N/A"]),
    ]


def test_sheets_are_returned_in_tab_order():
    sparse_row_xml = '<row><c r="AB1"><v>1</v></c></row>'
    workbook = Workbook(
        make_xlsx(
            {
                "R&amp;D": make_text_rows_xml(["first"]),
                "Empty": "",
                "Last": sparse_row_xml,
            }
        )
    )
    assert workbook.sheet_names == ["R&D", "Empty", "Last"]
    assert list(map(workbook.rows, range(3))) == [
        [(0, [0], ["text"], ["first"])],
        [],
        [(0, [27], ["number"], ["1"])],
    ]


def test_out_of_range_address_raises_value_error():
    with pytest.raises(ValueError, match="outside the sheet"):
        Workbook(
            make_xlsx({"Sheet": '<row r="99999999999"><c><v>1</v></c></row>'})
        ).rows(0)


def test_corrupt_workbooks_do_not_fail_the_batch(spark):
    # The corrupt inputs are synthetic.
    valid_xlsx = make_xlsx({"Sheet": make_text_rows_xml(["a"], [], ["", "b"])})
    contents = [
        valid_xlsx,
        valid_xlsx[:200],
        b"",
        make_xlsx({"Sheet": "<row>"}),
        valid_xlsx.replace(b"<t>a", b"<t>z"),
        None,
    ]
    contents.append(make_xlsx({"Sheet": make_text_rows_xml(["a"]), "Unread": "<row>"}))
    sheets_df = read_first_sheets(
        spark.createDataFrame(enumerate(contents), "file_id bigint, content binary")
    )
    assert collect_sorted_values(sheets_df.filter("fault IS NOT NULL"), "file_id") == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]
    assert collect_sorted_values(to_grid(sheets_df), "row_no", "cells") == [
        (0, ["a"]),
        (2, [None, "b"]),
    ]


def test_sparse_sheet_memory_scales_with_non_empty_cells(spark):
    last_column_rows_xml = "".join(
        f'<row r="{row}"><c r="XFD{row}"><v>1</v></c></row>' for row in range(3, 2003)
    )
    report_xml = make_text_rows_xml(["km"], ["5"])
    sparse_xlsx = make_xlsx({"Report": report_xml + last_column_rows_xml})
    tracemalloc.start()
    Workbook(sparse_xlsx).rows(0)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 4 * 2**20

    uploads_df = spark.createDataFrame(
        enumerate([sparse_xlsx, make_xlsx({"Report": report_xml})]),
        "file_id bigint, content binary",
    )
    reports_df = read_report_sheets(uploads_df, None, 10).selectExpr(
        "file_id", "records[1] AS line", "size(records) AS rows"
    )
    assert collect_sorted_values(reports_df, *reports_df.columns) == [
        (0, ["5", None], 2002),
        (1, ["5"], 2),
    ]
    assert (
        collect_sorted_values(list_cells(uploads_df), "col_no")
        == [1] * 4 + [16_384] * 2000
    )


def test_choose_sheet_prioritizes_keyword_order_over_tab_order():
    sheet_name_lists = [
        ["Details", "Report", "MetaDATA", "Data"],
        ["Cover", "Notes"],
        ["Cover", "emissions"],
    ]
    assert list(map(choose_sheet, sheet_name_lists)) == [
        (2, "data"),
        (0, None),
        (1, "emission"),
    ]
