from tests.support import assert_same_rows
from tillwatch.sources import files
from tillwatch.sources.published import PublishedTable


def test_published_table_is_smaller_than_working_table(spark, tmp_path):
    df = spark.range(20_000, numPartitions=1).selectExpr(
        "id AS row_id", "concat('C', abs(hash(id))) AS account"
    )
    files.write_parquet(df, f"{tmp_path}/working")
    table = PublishedTable(spark, str(tmp_path), "published")
    table.publish(df)
    working_size, published_size = (
        next(tmp_path.glob(f"{name}/part-*")).stat().st_size
        for name in ("working", "published")
    )
    assert published_size < 0.8 * working_size
    assert_same_rows(table.read(), df)
