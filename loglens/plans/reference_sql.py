"""DuckDB SQL that states what jobs return, to compare them with.

Each statement runs over views named after the tables (log_records,
log_lines, page_list, ip_count_history).
"""

_LOG = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY timestamp, pageid, visitorid ORDER BY batch_id, seq) AS rn
  FROM log_records)
"""
_L = _LOG + ", L AS (SELECT timestamp, pageid, visitorid, ip, loglevel, httpmethod, httpversion, statuscode FROM ranked WHERE rn = 1)\n"
_H = "H AS (SELECT DISTINCT visitorid, timestamp, ip FROM log_records WHERE ip IS NOT NULL)"

LOAD_LOGS = _L + "SELECT * FROM L"
LOGS_BY_TIMESTAMP = _L + "SELECT timestamp, visitorid, pageid, httpmethod, httpversion, loglevel, statuscode FROM L"
LOGS_BY_LOGLEVEL = _L + "SELECT loglevel, timestamp, pageid, visitorid, httpmethod, httpversion, statuscode FROM L WHERE loglevel IS NOT NULL"
VISITORS_BY_PAGEID = _L + "SELECT pageid, timestamp, visitorid FROM L"
VIEWED_PAGES_BY_VISITORID = _L + "SELECT visitorid, timestamp, pageid FROM L"
LOAD_VISITOR_IPS = "WITH " + _H + " SELECT * FROM H"
VISITOR_IPS = "SELECT seq, visitorid, timestamp, ip FROM log_records"
SAMPLE_LOGS = _L + """SELECT CAST(row_number() OVER (ORDER BY timestamp, visitorid, pageid) AS INTEGER) AS pos,
        timestamp, visitorid, pageid, httpmethod, httpversion, loglevel, statuscode
        FROM (SELECT * FROM L ORDER BY timestamp, visitorid, pageid LIMIT 10)"""
LOGS_AT_LEVEL = _L + """SELECT CAST(row_number() OVER (ORDER BY timestamp, pageid, visitorid) AS INTEGER) AS pos,
        loglevel, timestamp, pageid, visitorid, httpmethod, httpversion, statuscode
        FROM (SELECT * FROM L WHERE loglevel = 'ERROR' ORDER BY timestamp, pageid, visitorid LIMIT 10)"""
TOP_VISITORS = _L + """, V AS (SELECT visitorid, count(*) AS visits FROM L GROUP BY visitorid)
        SELECT CAST(row_number() OVER (ORDER BY visits DESC, visitorid) AS INTEGER) AS rank, visitorid, visits,
               visits / (SELECT count(*) FROM L) AS share
        FROM (SELECT * FROM V ORDER BY visits DESC, visitorid LIMIT 10)"""
TOP_PAGES = _L + """, P AS (SELECT pageid, count(*) AS visits, count(DISTINCT visitorid) AS distinct_visitors FROM L GROUP BY pageid)
        SELECT CAST(row_number() OVER (ORDER BY visits DESC, pageid) AS INTEGER) AS rank, pageid, visits, distinct_visitors
        FROM (SELECT * FROM P ORDER BY visits DESC, pageid LIMIT 10)"""
HOURLY_LEVEL_COUNTS = _L + """SELECT timestamp - ((timestamp % 3600000) + 3600000) % 3600000 AS hour_start, loglevel, count(*) AS rows
        FROM L GROUP BY 1, 2"""
PAGE_AUDIENCE_SIZES = _L + """SELECT pageid, count(*) AS visits, count(DISTINCT visitorid) AS distinct_visitors,
        min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp FROM L GROUP BY pageid"""
VISITOR_IP_SUMMARY = "WITH " + _H + """ SELECT visitorid, count(DISTINCT ip) AS distinct_ips, count(*) AS ip_uses,
        min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp FROM H GROUP BY visitorid"""
SHARED_IPS = "WITH " + _H + """ SELECT ip, count(DISTINCT visitorid) AS visitors, count(*) AS uses,
        min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp FROM H GROUP BY ip
        HAVING count(DISTINCT visitorid) >= 2"""
FIRST_PAGE_PER_VISITOR = _L + """SELECT visitorid, min(timestamp) AS first_timestamp,
        arg_min(pageid, (timestamp, pageid)) AS first_pageid, max(timestamp) AS last_timestamp, count(*) AS visits
        FROM L GROUP BY visitorid"""
CONFLICTING_COPIES = """SELECT timestamp, pageid, visitorid, count(*) AS copies,
        count(DISTINCT (ip, loglevel, httpmethod, httpversion, statuscode)) AS variants,
        count(DISTINCT ip) AS distinct_ips,
        arg_min(seq, (batch_id, seq)) AS winner_seq, min(batch_id) AS winner_batch_id
        FROM log_records GROUP BY timestamp, pageid, visitorid HAVING count(*) >= 2"""
CLASSIFY_LOGLEVEL = """SELECT seq, statuscode, loglevel,
        CASE WHEN statuscode = 500 THEN 'ERROR' WHEN statuscode IN (403, 404) THEN 'WARNING'
             WHEN statuscode = 201 THEN 'EVENT' ELSE 'INFO' END AS derived_level,
        coalesce(loglevel = (CASE WHEN statuscode = 500 THEN 'ERROR' WHEN statuscode IN (403, 404) THEN 'WARNING'
             WHEN statuscode = 201 THEN 'EVENT' ELSE 'INFO' END)
             OR (loglevel = 'DEBUG' AND statuscode NOT IN (500, 403, 404, 201)), false) AS follows
        FROM log_records WHERE statuscode IS NOT NULL"""
EXACT_RUNNING_DISTINCT_IPS = """WITH F AS (SELECT ip, min(batch_id) AS batch_id FROM log_records WHERE ip IS NOT NULL GROUP BY ip),
        B AS (SELECT DISTINCT batch_id FROM log_records WHERE ip IS NOT NULL),
        N AS (SELECT B.batch_id, count(F.ip) AS new_ips FROM B LEFT JOIN F USING (batch_id) GROUP BY B.batch_id)
        SELECT batch_id, new_ips, CAST(sum(new_ips) OVER (ORDER BY batch_id) AS BIGINT) AS distinct_ips FROM N"""
GROWTH_TRIGGER = """WITH RECURSIVE S AS (
          SELECT row_number() OVER (ORDER BY batch_id) AS i, batch_id, ip_count FROM ip_count_history),
        T(i, batch_id, ip_count, fired, baseline) AS (
          SELECT i, batch_id, ip_count, ip_count > 5000, CASE WHEN ip_count > 5000 THEN ip_count ELSE 0 END FROM S WHERE i = 1
          UNION ALL
          SELECT S.i, S.batch_id, S.ip_count, S.ip_count - T.baseline > 5000,
                 CASE WHEN S.ip_count - T.baseline > 5000 THEN S.ip_count ELSE T.baseline END
          FROM T JOIN S ON S.i = T.i + 1)
        SELECT batch_id, ip_count, fired, baseline FROM T"""
RELATED_PAGES = """WITH S AS (SELECT DISTINCT pageid, visitorid FROM log_records WHERE visitorid != ''),
        N AS (SELECT pageid, count(*) AS n FROM S GROUP BY pageid),
        C AS (SELECT a.pageid, b.pageid AS related_pageid, count(*) AS common_visitors
              FROM S a JOIN S b ON a.visitorid = b.visitorid AND a.pageid != b.pageid GROUP BY ALL),
        J AS (SELECT C.*, common_visitors / (p.n + q.n - common_visitors) AS similarity
              FROM C JOIN N p ON p.pageid = C.pageid JOIN N q ON q.pageid = C.related_pageid)
        SELECT pageid, CAST(row_number() OVER (PARTITION BY pageid ORDER BY similarity DESC, related_pageid) AS INTEGER) AS rank,
               related_pageid, common_visitors, similarity
        FROM J QUALIFY rank <= 10"""
