"""CSV text is written in files that one task can read."""

from strata.sources.raw import read_csv, write_csv
from strata.sources.schemas import schema_of


def test_large_tables_are_split_into_headed_files(spark, tmp_path):
    # Made-up names with line breaks, commas and quotes.
    schema = schema_of("customers")
    texts = ["a\nb", 'c,"d"', " e ", None, "f"]
    rows = [tuple(i if f.name == "customer_id" else texts[i] if f.dataType.typeName() == "string" else None for f in schema.fields) for i in range(5)]
    table = spark.createDataFrame(rows, schema).coalesce(1)
    write_csv(table, str(tmp_path / "t"), rows_per_file=2)
    assert len(list((tmp_path / "t").glob("part-*.csv"))) == 3
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "t"), "customers").collect())) == rows
