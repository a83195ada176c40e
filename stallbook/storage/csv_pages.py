"""Export numbered rows as spreadsheet-sized CSV files with deterministic names."""

import pyarrow as pa
from pyarrow import csv
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.storage.location import Location

# Stay below the spreadsheet limit of 1,048,576 rows.
_ROWS_PER_PAGE = 1_000_000


def write_csv_pages(
    df: DataFrame,
    row_number_col: str,
    output_dir: Location,
    page_rows: int = _ROWS_PER_PAGE,
) -> None:
    """Write rows, numbered from 1 in `position`, as `page-00001.csv` and so on, with headers.

    Each page is written by a task of its own, over the page of an earlier list. No file is removed:
    a page that the list no longer fills is left with just its header, as is the first of no rows.
    """
    uri = output_dir.uri

    def write_page(page_number: pa.Table, page: pa.Table) -> pa.Table:
        fs, path = FileSystem.from_uri(uri)
        fs.create_dir(path)
        with fs.open_output_stream(
            f"{path}/page-{page_number['page'][0].as_py():05}.csv"
        ) as sink:
            csv.write_csv(page.drop_columns("page").sort_by(row_number_col), sink)
        return page_number

    num_pages = max(-(-df.count() // page_rows), len(output_dir.glob("page-*.csv")), 1)
    page_numbers = df.sparkSession.range(1, num_pages + 1, numPartitions=1).toDF("page")
    paginated = df.withColumn("page", F.ceil(F.col(row_number_col) / page_rows))
    by_page = page_numbers.groupBy("page").cogroup(paginated.groupBy("page"))
    by_page.applyInArrow(write_page, "page long").write.format("noop").mode(
        "append"
    ).save()
