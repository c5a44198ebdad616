"""Book-stock workbooks given as bytes, from other programs than the one that writes ours."""

from __future__ import annotations

import io
import zipfile
from datetime import date, datetime

from stockrecon.operators import sheets
from stockrecon.plans import pipelines, runs
from tests.conftest import data_dir

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
OFFICE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
HEADER = ["Codice articolo", "Giac.att", "Giac.att", "Dep"]


def foreign_workbook() -> bytes:
    """A made-up workbook with prefixed elements, formatted runs, formulas, cells without
    references, and a first sheet that is the second part."""
    texts = "".join(f"<x:si><x:t>{t}</x:t></x:si>" for t in HEADER)
    texts += '<x:si><x:r><x:t>AB</x:t></x:r><x:r><x:rPr/><x:t xml:space="preserve">12 </x:t></x:r><x:rPh sb="0" eb="1"><x:t>aid</x:t></x:rPh></x:si>'
    cell = lambda kind, value: f'<x:c t="{kind}"><x:v>{value}</x:v></x:c>'
    lines = ["".join(cell("s", i) for i in range(4)),
             cell("s", 4) + "<x:c/>" + '<x:c><x:f>2*6</x:f><x:v>12E0</x:v></x:c>' + cell("str", "FE"),
             cell("n", "7000123.0") + "<x:c/>" + cell("str", "5.0") + cell("n", "0"),
             cell("str", "7000123") + "<x:c/>" + cell("n", "8") + cell("str", "0"),
             cell("str", "C_x0041_") + "<x:c/>" + cell("e", "#N/A") + cell("str", "FE"),
             '<x:c t="inlineStr"><x:is><x:t></x:t></x:is></x:c><x:c/>' + cell("n", "1") + cell("str", "FE")]
    rels = "http://schemas.openxmlformats.org/package/2006/relationships"
    parts = {
        "xl/workbook.xml": f'<x:workbook xmlns:x="{MAIN}" xmlns:q="{OFFICE}"><x:sheets><x:sheet name="Stock" sheetId="7" q:id="b"/><x:sheet name="Legend" sheetId="1" q:id="a"/></x:sheets></x:workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{rels}"><Relationship Id="a" Type="{OFFICE}/worksheet" Target="worksheets/sheet1.xml"/>'
                                      f'<Relationship Id="b" Type="{OFFICE}/worksheet" Target="/xl/worksheets/sheet2.xml"/><Relationship Id="t" Type="{OFFICE}/sharedStrings" Target="texts.xml"/></Relationships>',
        "xl/texts.xml": f'<x:sst xmlns:x="{MAIN}">{texts}</x:sst>',
        "xl/worksheets/sheet1.xml": f'<x:worksheet xmlns:x="{MAIN}"><x:sheetData/></x:worksheet>',
        "xl/worksheets/sheet2.xml": f'<x:worksheet xmlns:x="{MAIN}"><x:sheetData>{"".join(f"<x:row>{line}</x:row>" for line in lines)}</x:sheetData></x:worksheet>',
    }
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, content in parts.items():
            z.writestr(name, content)
    return out.getvalue()


def test_every_delivered_workbook_is_loaded_or_faulty(spark):
    folder = data_dir("odd")
    faulty = {r.path for r in runs.faults_of_deliveries(spark, folder).collect()}
    sources = pipelines.delivered_sources(spark.read.parquet(f"{folder}/workbook_files.parquet"))
    files = sheets.landing_file_scan(sources.listing())
    checks = sheets.file_checks(files, sources.sheet_rows(files))
    accepted = {r.path for r in checks.where("reason IS NULL").collect()}
    assert accepted and faulty and not accepted & faulty
    assert accepted | faulty == {r.path for r in files.collect()}
    assert runs.load_deliveries(spark, folder).count() > 0
