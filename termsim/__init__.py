"""termsim: related terms from TF-IDF co-occurrence scores, as Spark DataFrame jobs.

Start with `termsim.plans.jobs` (complete jobs), `termsim.operators` (the
stages), `termsim.streaming.pipelines` (streaming jobs) and
`termsim.plans.table_queries` (one report per function over a folder of
Parquet tables).
"""
