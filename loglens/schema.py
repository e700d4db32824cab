"""Column names, key columns, value domains and schemas of the log tables."""

from pyspark.sql import types as T

# Field order of a landed log line (positions 0..7).
LINE_FIELDS = [
    "timestamp", "visitorid", "ip", "httpmethod",
    "pageid", "httpversion", "statuscode", "loglevel",
]

# Column order of the log table.
LOG_COLUMNS = [
    "timestamp", "pageid", "visitorid", "ip",
    "loglevel", "httpmethod", "httpversion", "statuscode",
]

LOG_KEY = ["timestamp", "pageid", "visitorid"]
IP_HISTORY_COLUMNS = ["visitorid", "timestamp", "ip"]
PAGE_COLUMNS = ["pageid", "pagename", "service"]

# Accepted values of the three enumerated fields (exact case).
LOG_LEVELS = ["ERROR", "WARNING", "EVENT", "DEBUG", "INFO"]
HTTP_METHODS = ["GET", "PUT", "PATCH", "DELETE", "POST", "HEAD"]
HTTP_VERSIONS = ["HTTP/1.0", "HTTP/1.1", "HTTP/2.0"]

# Status codes the traffic rules produce.
KNOWN_STATUS_CODES = [200, 201, 403, 404, 500]

# Order in which a rejected line is given its reason.
REJECT_REASONS = [
    "fields", "timestamp", "loglevel", "httpmethod",
    "httpversion", "statuscode", "pageid",
]

LOG_SCHEMA = T.StructType([
    T.StructField("timestamp", T.LongType()),
    T.StructField("pageid", T.StringType()),
    T.StructField("visitorid", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("loglevel", T.StringType()),
    T.StructField("httpmethod", T.StringType()),
    T.StructField("httpversion", T.StringType()),
    T.StructField("statuscode", T.IntegerType()),
])

RECORD_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("batch_id", T.LongType())]
    + LOG_SCHEMA.fields
)

LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# The four re-keyed views of the log table: name -> (key columns, columns).
VIEWS = {
    "logs_by_loglevel": (
        ["loglevel", "timestamp", "pageid", "visitorid"],
        ["loglevel", "timestamp", "pageid", "visitorid",
         "httpmethod", "httpversion", "statuscode"],
    ),
    "logs_by_timestamp": (
        ["timestamp", "visitorid", "pageid"],
        ["timestamp", "visitorid", "pageid",
         "httpmethod", "httpversion", "loglevel", "statuscode"],
    ),
    "visitors_by_pageid": (
        ["pageid", "timestamp", "visitorid"],
        ["pageid", "timestamp", "visitorid"],
    ),
    "viewed_pages_by_visitorid": (
        ["visitorid", "timestamp", "pageid"],
        ["visitorid", "timestamp", "pageid"],
    ),
}
