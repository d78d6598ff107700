"""Round trips through every format return the input as a multiset of rows."""

from __future__ import annotations

import pytest

from loomtext.plans import formats
from loomtext.session import read_table

CASES = [
    (formats.csv_round_trip, "reviews"), (formats.txt_as_csv_scan, "wtext_rows"),
    (formats.json_round_trip, "wiki_dump"), (formats.parquet_nested_round_trip, "ner_sentences"),
    (formats.avro_round_trip, "reviews"), (formats.orc_round_trip, "ner_sentences"),
    (formats.workbook_round_trip, "wtext_rows"),
]


@pytest.mark.parametrize("job,table", CASES, ids=[c[0].__name__ for c in CASES])
def test_round_trip_is_lossless(spark, odd, job, table):
    original = read_table(spark, odd, table)
    back = job(spark, odd)
    assert back.columns == original.columns
    assert [f.dataType for f in back.schema.fields] == [f.dataType for f in original.schema.fields]
    assert back.exceptAll(original).count() == 0
    assert original.exceptAll(back).count() == 0


def test_text_with_awkward_fields_survives_csv(spark, tmp_path):
    from loomtext.sources import files
    # Made-up rows with delimiters, quotes, line breaks, padding and nulls.
    rows = [(1, 'a,b "quoted"\r\nnext', "  padded  "), (2, "", None), (3, None, "")]
    df = spark.createDataFrame(rows, "id long, a string, b string")
    path = str(tmp_path / "t.csv")
    files.write(df, path)
    back = files.read(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_unknown_extension_is_refused_before_reading(spark):
    from loomtext.sources import files
    with pytest.raises(files.UnsupportedFormatError, match="xml"):
        files.read(spark, "/nowhere/at/all/rows.xml")
