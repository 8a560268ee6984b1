import gzip
from itertools import cycle

import pytest
from pyspark.errors import AnalysisException

from statloom.sources.csv import ingest_lines, read_csv, read_lines
from statloom.sources.output import OutputWriter
from statloom.sources.tables import SchemaError, Table
from statloom.studies import life
from tests.support.tables import assert_same_rows, to_pandas, read_output

HEADERS = {"Country": "country", 'Income, "real" ($)': "income"}
# These CSV files, including the malformed rows and headers, are synthetic test data.
FILES = {
    "good.csv": [
        ',"Income, ""real"" ($)",Country',
        '1, 12.5 ,"Atlantis, ""Old"""',
        '2,"1,250.5",',
        "",
        '3,4,Le"muria',
        '4,5,"Mu',
        "5,6",
    ],
    "lacking.csv": ["Country,Other", "Mu,1"],
    "twice.csv": ['Country,Country,"Income, ""real"" ($)"', "Mu,Mu,1"],
}


def test_validates_each_csv_file_against_its_header(spark, tmp_path, as_if_large):
    for name, lines in FILES.items():
        (tmp_path / name).write_text("\r\n".join(lines))
    lines, files = read_lines(spark, str(tmp_path))
    file_names = {file_id: path.split("/")[-1] for path, file_id in files.collect()}
    result = ingest_lines(lines, HEADERS, ["country"], ["income"])
    assert sorted(map(tuple, result.records.drop("file_id").collect())) == [
        (2, 'Atlantis, "Old"', 12.5),
        (3, None, None),
    ]
    assert {
        (file_names[row.file_id], row.line_no): row.reason
        for row in result.rejected.collect()
    } == {
        ("good.csv", 4): "empty line",
        ("good.csv", 5): "stray or unclosed quote",
        ("good.csv", 6): "stray or unclosed quote",
        ("good.csv", 7): "wrong number of fields",
        **dict.fromkeys(
            [("lacking.csv", 1), ("lacking.csv", 2)], "header lacks or repeats: income"
        ),
        **dict.fromkeys(
            [("twice.csv", 1), ("twice.csv", 2)], "header lacks or repeats: country"
        ),
    }


def test_preserves_line_numbers_in_split_and_compressed_files(spark, tmp_path):
    content = "\n".join(map(str, range(1, 3_001)))
    (tmp_path / "plain.csv").write_text(content)
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(content.encode()))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    lines = to_pandas(read_lines(session, str(tmp_path))[0])
    assert len(lines) == 6_000 and (lines.line_no == lines.line_text.astype(int)).all()


def test_ingest_from_csv_dir_matches_ingest_from_lines_table(tables, tmp_path):
    lines = tables.read("health_csv_lines").drop_duplicates().sort_values("line_no")
    csv_dir = tmp_path / "delivery"
    (csv_dir / "late").mkdir(parents=True)
    (csv_dir / "_hidden.csv").write_text("never read")
    for (file_id, rows), template in zip(
        lines.groupby("file_id"), cycle(["{}.CSV", "late/{}.txt", "{}.csv"])
    ):
        (csv_dir / template.format(file_id)).write_text(
            "".join(f"{line}\n" for line in rows.line_text)
        )
    table_df = tables.run(life.health_csv_ingest, out_dir=tmp_path / "out")
    csv_df = tables.run(
        life.health_csv_ingest, out_dir=tmp_path / "delivered", csv_dir=str(csv_dir)
    )
    assert csv_df.dtypes.equals(table_df.dtypes)
    files = read_output(tmp_path, "delivered/files").set_index("file_id").path
    assert [path.split("/")[-1] for path in files[files.index.isna()]] == [
        "_hidden.csv"
    ]
    csv_df["file_id"] = (
        csv_df.file_id.map(files).str.extract(r"(\d+)\.\w+$")[0].astype(int)
    )
    renumbered_dfs = (
        df.assign(line_no=df.groupby("file_id").line_no.rank())
        for df in (csv_df, table_df)
    )
    assert_same_rows(*renumbered_dfs, ["file_id", "line_no"])
    assert (
        len(table_df) + (read_output(tmp_path, "out/quarantine").line_no > 1).sum()
        == (lines.line_no > 1).sum()
    )


def test_csv_round_trip_preserves_types(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, ' a, "b" ', 0.1 + 0.2), (2, "c", None)],
        "id int, name string, value double",
    )
    OutputWriter(spark, "test", tmp_path).write_csv("table", df)
    loaded_df = read_csv(spark, f"{tmp_path}/table")
    assert loaded_df.dtypes == df.dtypes and sorted(loaded_df.collect()) == df.collect()


def test_existing_results_are_never_overwritten(spark, tmp_path):
    writer = OutputWriter(spark, "test", tmp_path)
    assert not writer.has("numbers")
    writer.write("numbers", spark.range(3))
    with pytest.raises(AnalysisException, match="already exists"):
        writer.write("numbers", spark.range(5))
    assert writer.has("numbers") and len(read_output(tmp_path, "numbers")) == 3


def test_output_defaults_to_unique_path_under_checkpoint_dir(spark):
    first = OutputWriter(spark, "test")
    second = OutputWriter(spark, "test")
    assert first.folder != second.folder and first.folder.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_table_read_widens_types_and_rejects_narrowing(spark, tmp_path):
    spark.range(2).selectExpr(
        "int(id) AS small", "id AS large", "'x' AS extra"
    ).write.parquet(f"{tmp_path}/t.parquet")
    schema = {"large": "bigint", "small": "double"}
    assert Table("t", schema).read(spark, tmp_path).dtypes == list(schema.items())
    with pytest.raises(SchemaError, match="large is bigint, not int"):
        Table("t", {"large": "int"}).read(spark, tmp_path)
