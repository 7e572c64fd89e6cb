-- sales_stream_ingest: each sales line once.
SELECT DISTINCT * FROM fact_sales
