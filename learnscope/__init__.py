"""learnscope: learner-engagement analytics on Apache Spark.

Raw CRM and event-log tables (a student roster, messages, video player events and
assessment events) are refined into per-activity engagement facts, funnels and
cohort rollups, plus data-quality reports, approximate summaries, models and
streaming jobs. Every job is a lazy function from DataFrames to a DataFrame, so
Catalyst plans the whole lineage at once.
"""
