"""Input readers for Parquet tables of export rows and folders of CSV files and workbooks."""
