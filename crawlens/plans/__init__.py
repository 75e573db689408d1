"""Jobs: complete plans from input tables to a result, each a function of
``(spark, tables_dir, **parameters)``.  Where a job's result can be stated in SQL, the
module holds that SQL as a constant beside the job, for testing against another engine."""
