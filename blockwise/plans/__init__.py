"""The study's jobs.

``study`` and ``summaries`` hold DataFrame-level steps (cleaning, counting,
joining, summarising); ``jobs`` wraps them as functions of
``(spark, data_dir)`` that read the raw tables, write the outputs a step
publishes and return the result as a DataFrame.
"""
