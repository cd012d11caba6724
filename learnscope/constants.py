"""Values fixed by the engagement model: category spellings, anchors and defaults.

Categories are matched exactly as stored: case and surrounding spaces count, so
'Outbound' or ' video_link ' are not the accepted spellings.
"""

from datetime import timedelta

# Layout of every text time in the logs (Spark datetime pattern, no zone).
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Message direction values.
OUTBOUND = "outbound"
INBOUND = "inbound"

# Outbound message types that prompt a lesson and so open an activity window.
# The legacy 'quiz_start' type is deliberately not an anchor.
ANCHOR_TYPES = ("video_link", "quiz_start_prompt", "project_prompt")

# Message types counted separately in message signals, in output order.
MESSAGE_TYPES = ("video_link", "quiz_start_prompt", "project_prompt", "help", "text")

# Video player event types.
VIDEO_STARTED = "video_started"
VIDEO_PROGRESS = "video_progress"
VIDEO_COMPLETED = "video_completed"

# Assessment types and lifecycle events.
ASSESSMENT_TYPES = ("quiz", "project")
STARTED = "started"
COMPLETED = "completed"
SCORED = "scored"

# Accepted values per categorical source column: (table, column) -> values.
ACCEPTED_VALUES = {
    ("bq_messages", "direction"): ("outbound", "inbound"),
    ("bq_messages", "message_type"): ("video_link", "quiz_start_prompt", "project_prompt", "help", "text"),
    ("bq_video_events", "event_type"): ("video_started", "video_progress", "video_completed"),
    ("bq_assessment_events", "assessment_type"): ("quiz", "project"),
    ("bq_assessment_events", "event_type"): ("started", "completed", "scored"),
}

# The last window of a student lasts this long after its start.
WINDOW_TAIL = timedelta(days=7)

# Cohort rollup defaults: the grade it reports on and the progress that counts as watched.
COHORT_GRADE = 7
WATCHED_PROGRESS = 80.0

# Source table names, in load order.
SOURCE_TABLES = ("crm_students", "bq_messages", "bq_video_events", "bq_assessment_events")

# Log tables and the column holding their text time.
LOG_TIME_COLUMNS = {
    "bq_messages": "message_ts",
    "bq_video_events": "event_ts",
    "bq_assessment_events": "event_ts",
}
