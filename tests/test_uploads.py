"""Uploaded files: routing, headers, workbooks, maps, and what becomes of them. All files are made up for the test."""

from __future__ import annotations

import datetime as dt
import io
import json
import zipfile

import pytest

from donorlake.operators import donations
from donorlake.plans import uploads as jobs
from donorlake.schema import DONATIONS, UPLOAD_HEADERS, UPLOADS
from donorlake.sources import upload

HEADERS = [(1, "candidates", "Age", "age"), (2, "candidates", "Genre", "gender"), (3, "candidates", "Taille", "height"),
           (4, "candidates", "ELIGIBILITE", "eligibility"), (5, "candidates", "Date", "form_fill_date"),
           (6, "donor", "Horodateur", "timestamp"), (7, "donor", "Age", "age"), (8, "donor", "Sexe", "gender")]


def workbook(rows: list[list]) -> bytes:
    """A workbook whose data sheet is the second file inside; dates are day numbers in style 1."""
    def cell(at: int, line: int, value) -> str:
        ref = f'r="{chr(65 + at)}{line}"'
        if isinstance(value, dt.date):
            return f'<c {ref} s="1"><v>{(value - dt.date(1899, 12, 30)).days}</v></c>'
        return f'<c {ref}><v>{value}</v></c>' if isinstance(value, (int, float)) else \
            f'<c {ref} t="inlineStr"><is><t>{value}</t></is></c>'

    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    lines = "".join(f'<row r="{i}">' + "".join(cell(j, i, v) for j, v in enumerate(row) if v is not None) + "</row>"
                    for i, row in enumerate(rows, 1))
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {main}><sheetData><row r="1"><c r="A1"><v>7</v></c></row></sheetData></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", f"<worksheet {main}><sheetData>{lines}</sheetData></worksheet>")
        z.writestr("xl/styles.xml", f'<styleSheet {main}><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')
        z.writestr("xl/workbook.xml", f'<workbook {main} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                   '<sheets><sheet name="Data" r:id="b"/><sheet name="Notes" r:id="a"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships><Relationship Id="a" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="b" Target="/xl/worksheets/sheet2.xml"/></Relationships>')
    return out.getvalue()


MAP = {"type": "FeatureCollection", "features": [
    {"type": "Feature", "properties": {"shapeName": "North"}, "geometry": {
        "type": "Polygon", "coordinates": [[[1.5, 2], [3, 4], [1.5, 2]], [[0, 0], [1, 1], [0, 0]]]}},
    {"type": "Feature", "properties": {}, "geometry": None},
    {"type": "Feature", "properties": {"shapeName": "Spot"}, "geometry": {"type": "Point", "coordinates": [1, 2]}},
    {"type": "Feature", "properties": {"shapeName": "Isles"}, "geometry": {
        "type": "MultiPolygon", "coordinates": [[[[5, 6], [7, 8], [5, 6]]], [[[9, 9], [8, 8], [9, 9]]]]}}]}

FILES = [
    ("Candidates_a.CSV", '﻿Genre,Age,Fiche,ELIGIBILITE\r\nhomme,41.0,9007199254740993,eligible\r\n"fem\nme",NA,,N/A\r\n'.encode()),
    ("candidates b.csv", b"Age,Date,Genre,Taille\n41,6/4/2022 9:30,Homme,70 kg\n41,6/4/2022 9:30,Homme,70 kg\n3.5,hier,,\n"),
    ("CANDIDATES.xlsx", workbook([["Taille", "Date", "Age"], [171.5, dt.date(2022, 6, 4), None], [None, "2022-6-4", 30]])),
    ("donor_a.csv", b"Age,Horodateur,Sexe\n0,1/2/2023 8:00:00,M\n30,1/2/2023 8:00:00,M\n,01/03/2023 09:00:00,F\n"),
    ("Donors.csv", b"Horodateur,Age\n,20\n"),
    ("donor.xls", b"\xd0\xcf"), ("candidates_cut.xlsx", workbook([["Age"], [1]])[:300]), ("candidates_none.csv", b""),
    ("candidates_latin.csv", "Genre\nâgé\n".encode("latin-1")), ("liste_candidates.csv", b"Age\n1\n"), ("campaign.csv", None),
    ("zones.GeoJSON", json.dumps(MAP).encode()), ("bad.geojson", b'{"type": "FeatureCollection", "feat'), ("zones_2.geojson", json.dumps(MAP).encode()),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("uploads"))
    rows = [(i, dt.datetime(2024, 1, 1), name, content) for i, (name, content) in enumerate(FILES)]
    spark.createDataFrame(rows, UPLOADS).write.parquet(f"{path}/uploads.parquet")
    spark.createDataFrame(HEADERS, UPLOAD_HEADERS).write.parquet(f"{path}/upload_headers.parquet")
    return path


def test_every_file_is_listed_with_its_rows_or_its_problem(spark, folder):
    files = {r["file_name"]: (r["kind"], r["data_rows"], r["problem"] is None) for r in jobs.scan_upload_folder(spark, folder).collect()}
    assert len(files) == len(FILES)
    assert files["Candidates_a.CSV"] == ("candidates", 2, True) and files["CANDIDATES.xlsx"] == ("candidates", 2, True)
    assert {name for name, (_, rows, fine) in files.items() if not fine and rows == 0} == {
        "donor.xls", "candidates_cut.xlsx", "candidates_none.csv", "candidates_latin.csv", "liste_candidates.csv",
        "campaign.csv", "zones.GeoJSON", "bad.geojson", "zones_2.geojson"}


def test_candidate_forms_are_all_kept_and_typed(spark, folder):
    rows = jobs.ingest_candidate_uploads(spark, folder).orderBy("upload_id", "row_no").collect()
    day = dt.date(2022, 6, 4)
    assert [(r["upload_id"], r["row_no"], r["age"], r["gender"], r["height"], r["form_fill_date"]) for r in rows] == [
        (0, 1, 41, "Homme", None, None), (0, 2, None, None, None, None),
        (1, 1, 41, "Homme", None, day), (1, 2, 41, "Homme", None, day), (1, 3, None, None, None, None),
        (2, 1, None, None, 171.5, day), (2, 2, 30, None, None, day)]
    assert (rows[0]["eligibility"], rows[0]["is_eligible"]) == ("Eligible", 1)
    assert [tuple(c) for c in rows[0]["other_columns"]] == [("Fiche", "9007199254740993")]
    assert rows[1]["other_columns"] == []


def test_register_ages_are_filled_over_all_files(spark, folder):
    rows = jobs.ingest_donation_uploads(spark, folder).orderBy("upload_id", "row_no").collect()
    assert [(r["upload_id"], r["row_no"], r["age"], r["ts"]) for r in rows] == [
        (3, 2, 30.0, dt.datetime(2023, 1, 2, 8)), (3, 3, 25.0, dt.datetime(2023, 1, 3, 9)), (4, 1, 20.0, None)]


def test_map_features_have_their_outer_ring(spark, folder):
    rows = jobs.load_boundary_files(spark, folder).orderBy("upload_id", "feature_no").collect()
    expected = [(0, "North", "Polygon", [[1.5, 2], [3, 4], [1.5, 2]]), (1, None, None, None), (2, "Spot", "Point", None),
                (3, "Isles", "MultiPolygon", [[5, 6], [7, 8], [5, 6]])]
    assert [tuple(r) for r in rows] == [(file, *rest) for file in (11, 13) for rest in expected]
    features = upload.boundary_features(spark.read.parquet(f"{folder}/uploads.parquet"))
    assert sorted(r[0] for r in features.select("feature_index").collect()) == list(range(8))


def test_a_folder_of_files_reads_like_the_table(spark, tmp_path):
    for name, content in FILES[:2]:
        (tmp_path / name).write_bytes(content)
    headers = spark.createDataFrame(HEADERS, UPLOAD_HEADERS)
    found = upload.inventory(upload.read_uploads(upload.read_folder(spark, str(tmp_path)), headers)).collect()
    assert {(r["file_name"], r["data_rows"]) for r in found} == {("Candidates_a.CSV", 2), ("candidates b.csv", 3)}


def test_refreshed_tables_hold_the_values_of_the_single_reports(spark, small_dir):
    from donorlake.operators import reports
    tabs = jobs.dashboard_refresh(spark, small_dir).where("tab = 'district_counts'").collect()
    cohort = reports.filter_cohort(jobs.ingest_candidate_uploads(spark, small_dir))
    alone = reports.district_counts(cohort).collect()
    assert tabs and sorted(map(str, (json.loads(r["row"]) for r in tabs))) == sorted(str(r.asDict()) for r in alone)


def test_recall_list_names_the_next_date_and_usual_group(spark):
    rows = [(1, 7, "11/03/2023 08:00:00", "M", 0.0, "B", "o +", None), (2, 7, "1/1/2023 08:00:00", "M", 30.0, "B", "O+", None),
            (3, 7, "1/2/2023 08:00:00", "M", 30.0, "B", "A+", None), (4, 8, "11/04/2023 08:00:00", "F", 30.0, "B", " ", None),
            (5, None, "1/1/2023 08:00:00", "F", 30.0, "B", "A+", None), (6, 9, "soon", "F", 30.0, "B", "A+", None),
            (7, 10, "2/1/2023 00:00:00", "F", None, "B", "B+", None), (8, 10, "1/1/2022 00:00:00", "F", None, "B", "A+", None)]
    found = donations.donor_recall_list(spark.createDataFrame(rows, DONATIONS)).orderBy("donor_id").collect()
    assert [tuple(r) for r in found] == [
        (7, 3, dt.date(2023, 11, 3), dt.date(2024, 2, 1), True, "Recent Donor", "O+"),
        (8, 1, dt.date(2023, 11, 4), dt.date(2024, 2, 2), False, "Recent Donor", None),
        (10, 2, dt.date(2023, 2, 1), dt.date(2023, 5, 2), True, "Returning Donor", "A+")]
