"""Explicit schemas of the four source tables.

Times stay text at load; every column is nullable because nothing upstream
declares a constraint.
"""

from pyspark.sql import types as T

CRM_STUDENTS = T.StructType([
    T.StructField("student_id", T.StringType()),
    T.StructField("school_id", T.StringType()),
    T.StructField("grade", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("parent_phone", T.StringType()),
    T.StructField("gender", T.StringType()),
])

BQ_MESSAGES = T.StructType([
    T.StructField("student_id", T.StringType()),
    T.StructField("activity_id", T.StringType()),
    T.StructField("message_ts", T.StringType()),
    T.StructField("direction", T.StringType()),
    T.StructField("message_type", T.StringType()),
    T.StructField("payload", T.StringType()),
])

BQ_VIDEO_EVENTS = T.StructType([
    T.StructField("student_id", T.StringType()),
    T.StructField("activity_id", T.StringType()),
    T.StructField("event_ts", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("progress_percent", T.DoubleType()),
])

BQ_ASSESSMENT_EVENTS = T.StructType([
    T.StructField("student_id", T.StringType()),
    T.StructField("activity_id", T.StringType()),
    T.StructField("event_ts", T.StringType()),
    T.StructField("assessment_type", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("max_score", T.DoubleType()),
])

SOURCE_SCHEMAS = {
    "crm_students": CRM_STUDENTS,
    "bq_messages": BQ_MESSAGES,
    "bq_video_events": BQ_VIDEO_EVENTS,
    "bq_assessment_events": BQ_ASSESSMENT_EVENTS,
}
