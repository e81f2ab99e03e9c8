"""Per-document parsers: nested XML, grouped HTML tables and menus, staged CSV text."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyframe.plans.markup import grouped_rows, menu_options, page_rows
from tallyframe.plans.staging import gathered, header_groups
from tallyframe.sources.csvtext import split_csv
from tallyframe.sources.htmldoc import select_options, table_rows
from tallyframe.sources.xmldoc import child_records, leaf_records, nested_records

# Vote page made up for the test: a shadowing Id, two sibling lists, an empty <Votos/>,
# a default namespace, an entity and a repeated scalar tag.
VOTES = """<?xml version="1.0" encoding="utf-8"?>
<ResultadosVotacion xmlns="urn:test">
  <Votacion><Id>1</Id><Fecha>2026-06-01T10:00:00</Fecha><Materia>A &amp; B</Materia><Materia>dup</Materia>
    <Votos>
      <Voto><ConvencionalId>5</ConvencionalId><Nombre>Uno Dos, Ana</Nombre><Opcion>A favor</Opcion></Voto>
      <Voto><Id>99</Id><ConvencionalId>7</ConvencionalId><Nombre> Tres  Cuatro, Luz</Nombre><Opcion>En contra</Opcion></Voto>
    </Votos>
    <Pareos><Pareo><Nombre>X</Nombre></Pareo></Pareos>
  </Votacion>
  <Votacion><Id>2</Id><Votos/></Votacion>
</ResultadosVotacion>"""


def test_leaf_records_inherit_and_shadow():
    recs = leaf_records(VOTES)
    fields = [r[2] for r in recs]
    assert [r[1] for r in recs] == ["Voto", "Voto", "Pareo", "Votacion"]
    assert fields[0]["Id"] == "1" and fields[0]["Materia"] == "A & B" and fields[0]["Opcion"] == "A favor"
    assert fields[1]["Id"] == "99" and fields[1]["Nombre"] == " Tres  Cuatro, Luz"
    assert fields[2] == {"Id": "1", "Fecha": "2026-06-01T10:00:00", "Materia": "A & B", "Nombre": "X"}
    assert fields[3] == {"Id": "2", "Votos": ""}


def test_empty_root_scalar_root_and_broken_documents():
    assert leaf_records('<a xmlns="urn:x">\n</a>') == []
    assert leaf_records("<a><b>1</b><c/></a>") == [(0, "a", {"b": "1", "c": ""})]
    assert leaf_records("<a><b>1</b>") is None
    assert leaf_records("<a>&nbsp;</a>") is None
    assert child_records("<L><R><Id>1</Id><N>x</N><N>y</N></R><R><Id>2</Id></R></L>") == [
        (0, "R", {"Id": "1", "N": "x"}), (1, "R", {"Id": "2"})]


def test_nested_records_use_the_outer_elements_own_fields():
    recs = nested_records(VOTES, "Votacion", "Voto")
    assert [(pos, own["Id"], [f.get("Id") for f in inner]) for pos, own, inner in recs] == [
        (0, "1", [None, "99"]), (1, "2", [])]


# Grouped result page made up for the test.
PAGE = """<html><body><select><option>Seleccione...</option><OPTION> Región &amp; Uno </OPTION></select>
<select></select><select><option>Comuna A</option></select>
<TABLE><tr><th>Nombre</th><th>Votos</th></tr>
<tr><td> 9 ANTES </td><td>1</td></tr>
<tr><td>LISTA A</td></tr>
<tr><td> 1 ANA&nbsp;UNO<br>HIJA </td><td></td><td>1.234</td></tr>
<tr><td></td><td>x</td></tr>
<tr><td>2 LUZ</td><td>IND</td><td>12</td>
<tr><td>Total</td><td>1.246</td></tr></TABLE></body></html>"""


def test_table_rows_and_cells():
    rows = table_rows(PAGE)
    assert rows[0] == ["9 ANTES", "1"]
    assert rows[2] == ["1 ANA\xa0UNO HIJA", "", "1.234"]
    assert rows[3] == ["", "x"]
    assert len(rows) == 6
    assert table_rows("<p>no table</p>") == []


def test_grouped_rows_and_menu_options(spark):
    pages = spark.createDataFrame([(1, ["Alcaldes"], PAGE), (2, ["Otra"], "<table><tr><td>3 SOLA</td></tr></table>")],
                                  "page_id bigint, path array<string>, html string")
    grouped = sorted((r.page_id, r.row_pos, r.heading, r.cells[0]) for r in grouped_rows(page_rows(pages)).collect())
    assert grouped == [(1, 0, None, "9 ANTES"), (1, 2, "LISTA A", "1 ANA\xa0UNO HIJA"), (1, 4, "LISTA A", "2 LUZ"),
                       (2, 0, None, "3 SOLA")]
    opts = sorted((r.page_id, r.select_pos, r.option_pos, r.label, tuple(r.path)) for r in menu_options(pages).collect())
    assert opts == [(1, 0, 1, "Región & Uno", ("Alcaldes", "Región & Uno")), (1, 2, 0, "Comuna A", ("Alcaldes", "Comuna A"))]
    assert select_options("<p/>") == []


def test_csv_split_keeps_quoted_breaks_and_padding():
    # CSV text made up for the test
    header, rows = split_csv('a,"b, c",d\n1," x ""y""\nz",3\n\n4,5\n')
    assert header == ["a", "b, c", "d"]
    assert rows == [["1", ' x "y"\nz', "3"], ["4", "5"]]
    assert split_csv("") == ([], [])


def test_staged_files_align_by_name(spark):
    # staged files made up for the test: reordered and missing columns, a blank header, '1.234'
    head_a = ("regiones_c,regiones_d,circ_electoral_c,mesas_d,Nombre de los Candidatos,Votos,,Electo")
    head_b = ("Votos,mesas_d,Nombre de los Candidatos,circ_electoral_c,regiones_c,Partido")
    files = spark.createDataFrame([
        ("f1.csv", head_a + "\n3015,R,7001,12V,ANA,1.234,,*\n3015,R,7001,12V,Total Votación,9,,\n"),
        ("f2.csv", head_b + "\n7,007,\"LUZ, B\",7.002,3001,IND\n"),
    ], "path string, body string").withColumn("written_at", F.current_timestamp())
    out = sorted((r.source_path, r.regiones_c, r.circ_electoral_c, r.mesas_d, r.Nombre_de_los_Candidatos, r.Votos,
                  r.Partido, r.tipo_mesa, r.reg_cod) for r in gathered(files).collect())
    assert out == [("f1.csv", 3015, 7001, "12V", "ANA", 1234, None, "V", 15),
                   ("f2.csv", 3001, 7002, "007", "LUZ, B", 7, "IND", "", 1)]
    groups = sorted((tuple(r.header), r.files, r.data_rows, r.blank_columns) for r in header_groups(files).collect())
    assert groups[0][1:] == (1, 1, 0) and groups[1][1:] == (1, 2, 1)
