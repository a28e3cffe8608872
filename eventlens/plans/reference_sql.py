"""DuckDB SQL stating what each exactly-defined query returns.

These are independent restatements used to test the Spark queries: they run
on DuckDB over the same raw tables, registered as views under their names.
Approximate queries and the ones without a single right answer have none.
"""

from __future__ import annotations

# Field trim: characters at or below U+0020 at either end.
_TRIM = r"'^[\x00-\x20]+|[\x00-\x20]+$'"
_INT = r"'[+-]?[0-9]+'"


def _field(i: int) -> str:
    return f"regexp_replace(f[{i}], {_TRIM}, '', 'g')"


def _long(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, {_INT}) THEN TRY_CAST({expr} AS BIGINT) END"


PARSED_BEHAVIOR_CTE = f"""
split_behavior AS (
  SELECT file_name, line_no, line, string_split(rtrim(line, ','), ',') AS f FROM behavior_log
),
typed_behavior AS (
  SELECT file_name, line_no, line, len(f) AS n,
         {_long(_field(1))} AS user_id,
         {_long(_field(2))} AS item_id,
         CASE WHEN regexp_full_match({_field(3)}, {_INT}) THEN TRY_CAST({_field(3)} AS INTEGER) END AS type_id,
         {_field(4)} AS behavior,
         {_long(_field(5))} AS event_ms
  FROM split_behavior
),
parsed_behavior AS (
  SELECT *,
         CASE WHEN n < 5 THEN 'fewer than 5 fields'
              WHEN user_id IS NULL THEN 'user_id is not a 64-bit integer'
              WHEN item_id IS NULL THEN 'item_id is not a 64-bit integer'
              WHEN type_id IS NULL THEN 'type_id is not a 32-bit integer'
              WHEN event_ms IS NULL THEN 'event_ms is not a 64-bit integer' END AS reason
  FROM typed_behavior
),
decoded_behavior AS (
  SELECT file_name, line_no, user_id, item_id, type_id, behavior, event_ms, epoch_ms(event_ms) AS ts
  FROM parsed_behavior WHERE reason IS NULL
),
views AS (SELECT * FROM decoded_behavior WHERE behavior = 'pv'),
view_windows AS (
  SELECT item_id, (floor(event_ms / 300000)::BIGINT + r.i) * 300000 AS end_ms
  FROM views, range(1, 13) r(i)
),
sliding_counts AS (
  SELECT epoch_ms(end_ms - 3600000) AS window_start, epoch_ms(end_ms) AS window_end,
         item_id, count(*) AS view_count
  FROM view_windows GROUP BY end_ms, item_id
),
topn AS (
  SELECT window_end,
         row_number() OVER (PARTITION BY window_end ORDER BY view_count DESC, item_id) AS rnk,
         item_id, view_count
  FROM sliding_counts QUALIFY rnk <= 3
),
behavior_marks AS (
  SELECT *, max(event_ms) OVER (PARTITION BY file_name ORDER BY line_no
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS watermark_ms
  FROM decoded_behavior
)
"""

DECODE_BEHAVIOR_LINES_SQL = f"WITH {PARSED_BEHAVIOR_CTE} SELECT * FROM decoded_behavior"

BEHAVIOR_LINE_REJECTS_SQL = f"""WITH {PARSED_BEHAVIOR_CTE}
SELECT file_name, line_no, line, reason FROM parsed_behavior WHERE reason IS NOT NULL"""

SLIDING_ITEM_COUNTS_SQL = f"WITH {PARSED_BEHAVIOR_CTE} SELECT * FROM sliding_counts"

HOT_ITEMS_TOPN_SQL = f"WITH {PARSED_BEHAVIOR_CTE} SELECT * FROM topn"

HOT_ITEMS_REPORT_SQL = f"""WITH {PARSED_BEHAVIOR_CTE}
SELECT window_end,
       '时间：' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
       || string_agg('No.' || rnk || ' 商品ID=' || item_id || ' 浏览量=' || view_count, chr(10) ORDER BY rnk)
       || chr(10) || repeat('=', 27) AS report
FROM topn GROUP BY window_end"""

HOT_ITEMS_BY_BEHAVIOR_SQL = f"""WITH {PARSED_BEHAVIOR_CTE},
expanded AS (
  SELECT behavior, item_id, (floor(event_ms / 300000)::BIGINT + r.i) * 300000 AS end_ms
  FROM decoded_behavior, range(1, 13) r(i)
),
counted AS (
  SELECT behavior, epoch_ms(end_ms) AS window_end, item_id, count(*) AS action_count
  FROM expanded GROUP BY behavior, end_ms, item_id
)
SELECT behavior, window_end,
       row_number() OVER (PARTITION BY behavior, window_end ORDER BY action_count DESC, item_id) AS rnk,
       item_id, action_count
FROM counted QUALIFY rnk <= 3"""

HOT_ITEMS_PER_CATEGORY_SQL = f"""WITH {PARSED_BEHAVIOR_CTE},
expanded AS (
  SELECT type_id, item_id, (floor(event_ms / 300000)::BIGINT + r.i) * 300000 AS end_ms
  FROM views, range(1, 13) r(i)
),
counted AS (
  SELECT epoch_ms(end_ms) AS window_end, type_id, item_id, count(*) AS view_count
  FROM expanded GROUP BY end_ms, type_id, item_id
)
SELECT window_end, type_id,
       row_number() OVER (PARTITION BY window_end, type_id ORDER BY view_count DESC, item_id) AS rnk,
       item_id, view_count
FROM counted QUALIFY rnk <= 3"""

HOURLY_BEHAVIOR_COUNTS_SQL = f"""WITH {PARSED_BEHAVIOR_CTE}
SELECT epoch_ms(floor(event_ms / 3600000)::BIGINT * 3600000) AS window_start, behavior,
       count(*) AS event_count
FROM decoded_behavior GROUP BY ALL"""

DISTINCT_USERS_PER_WINDOW_SQL = f"""WITH {PARSED_BEHAVIOR_CTE}
SELECT epoch_ms(floor(event_ms / 300000)::BIGINT * 300000) AS start_time,
       epoch_ms(floor(event_ms / 300000)::BIGINT * 300000 + 300000) AS end_time,
       count(DISTINCT user_id) AS user_count, count(*) AS event_count
FROM decoded_behavior GROUP BY ALL"""

BEHAVIOR_LATE_ROWS_SQL = f"""WITH {PARSED_BEHAVIOR_CTE}
SELECT file_name, line_no, item_id, behavior, event_ms, watermark_ms, watermark_ms - event_ms AS behind_ms
FROM behavior_marks WHERE event_ms <= watermark_ms"""

LATE_VIEWS_PER_WINDOW_SQL = f"""WITH {PARSED_BEHAVIOR_CTE},
expanded AS (
  SELECT watermark_ms, (floor(event_ms / 300000)::BIGINT + r.i) * 300000 AS end_ms
  FROM behavior_marks, range(1, 13) r(i) WHERE behavior = 'pv'
)
SELECT epoch_ms(end_ms) AS window_end, count(*) AS views,
       count(*) FILTER (WHERE watermark_ms >= end_ms - 1) AS lost_views
FROM expanded GROUP BY end_ms"""

PARSED_ORDERS_CTE = f"""
split_orders AS (
  SELECT file_name, line_no, line, string_split(rtrim(line, ','), ',') AS f FROM order_log
),
typed_orders AS (
  SELECT file_name, line_no, line, len(f) AS n,
         {_long(_field(1))} AS order_id,
         {_field(2)} AS event_type,
         {_field(3)} AS tx_id,
         {_long(_field(4))} AS event_ms
  FROM split_orders
),
parsed_orders AS (
  SELECT *,
         CASE WHEN n < 4 THEN 'fewer than 4 fields'
              WHEN order_id IS NULL THEN 'order_id is not a 64-bit integer'
              WHEN event_ms IS NULL THEN 'event_ms is not a 64-bit integer' END AS reason
  FROM typed_orders
),
decoded_orders AS (
  SELECT file_name, line_no, order_id, event_type, tx_id, event_ms, epoch_ms(event_ms) AS ts
  FROM parsed_orders WHERE reason IS NULL
),
next_pay AS (
  SELECT *,
    first_value(CASE WHEN event_type = 'pay' THEN event_ms END IGNORE NULLS) OVER w AS pay_ms,
    first_value(CASE WHEN event_type = 'pay' THEN file_name END IGNORE NULLS) OVER w AS pay_file_name,
    first_value(CASE WHEN event_type = 'pay' THEN line_no END IGNORE NULLS) OVER w AS pay_line_no,
    first_value(CASE WHEN event_type = 'pay' THEN tx_id END IGNORE NULLS) OVER w AS pay_tx_id
  FROM decoded_orders
  WINDOW w AS (PARTITION BY order_id ORDER BY event_ms, file_name, line_no
               ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
),
outcomes AS (
  SELECT file_name, line_no, order_id, ts,
         CASE WHEN pay_ms - event_ms < 15000 THEN 'payed successfully' ELSE 'timeOut' END AS result_msg
  FROM next_pay WHERE event_type = 'create'
)
"""

DECODE_ORDER_LINES_SQL = f"WITH {PARSED_ORDERS_CTE} SELECT * FROM decoded_orders"

ORDER_LINE_REJECTS_SQL = f"""WITH {PARSED_ORDERS_CTE}
SELECT file_name, line_no, line, reason FROM parsed_orders WHERE reason IS NOT NULL"""

ORDER_TIMEOUT_SQL = f"""WITH {PARSED_ORDERS_CTE}
SELECT file_name, line_no, order_id, result_msg FROM outcomes"""

ORDER_PAY_PAIRS_SQL = f"""WITH {PARSED_ORDERS_CTE}
SELECT file_name, line_no, order_id, pay_file_name, pay_line_no, pay_tx_id AS tx_id,
       pay_ms - event_ms AS latency_ms, pay_ms - event_ms < 15000 AS within_limit
FROM next_pay WHERE event_type = 'create' AND pay_ms IS NOT NULL"""

ORDER_OUTCOME_RATES_SQL = f"""WITH {PARSED_ORDERS_CTE}
SELECT epoch_ms(floor(epoch_ms(ts) / 300000)::BIGINT * 300000) AS window_start,
       count(*) AS creates,
       count(*) FILTER (WHERE result_msg = 'payed successfully') AS matched,
       count(*) FILTER (WHERE result_msg = 'timeOut') AS timed_out,
       count(*) FILTER (WHERE result_msg = 'payed successfully') / count(*) AS match_rate
FROM outcomes GROUP BY 1"""

ORDER_WATERMARK_AUDIT_SQL = f"""WITH {PARSED_ORDERS_CTE},
marked AS (
  SELECT file_name, line_no, event_ms,
         max(event_ms) OVER (PARTITION BY file_name ORDER BY line_no
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000 AS watermark_ms
  FROM decoded_orders
)
SELECT file_name, line_no, event_ms, watermark_ms, coalesce(event_ms <= watermark_ms, false) AS is_late
FROM marked"""

DECODED_USERS_CTE = f"""
split_users AS (
  SELECT file_name, line_no, string_split(rtrim(line, ','), ',') AS f FROM user_export
),
decoded_users AS (
  SELECT file_name, line_no, {_long('f[1]')} AS id, f[2] AS username, f[3] AS password
  FROM split_users WHERE len(f) >= 3 AND {_long('f[1]')} IS NOT NULL
)
"""

DECODE_USER_LINES_SQL = f"WITH {DECODED_USERS_CTE} SELECT * FROM decoded_users"

USER_HASH_EXPORT_SQL = f"""WITH {DECODED_USERS_CTE}
SELECT 'users' AS hash, CAST(id AS VARCHAR) AS field, username AS value
FROM decoded_users
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC, line_no DESC) = 1"""

DECODED_BOOKS_CTE = """
decoded_books AS (
  SELECT topic, part_no, msg_offset,
         TRY_CAST(json_extract_string(value, '$.user_id') AS BIGINT) AS user_id,
         TRY_CAST(json_extract_string(value, '$.book_id') AS BIGINT) AS book_id,
         TRY_CAST(json_extract_string(value, '$.book_type_id') AS BIGINT) AS book_type_id,
         json_extract_string(value, '$.behavior') AS behavior,
         TRY_CAST(json_extract_string(value, '$.create_time') AS BIGINT) AS create_time
  FROM book_actions WHERE value IS NOT NULL
),
timed_books AS (
  SELECT *, create_time - create_time % 1000 AS ts_ms, epoch_ms(create_time - create_time % 1000) AS ts
  FROM decoded_books
),
thumbs_hourly AS (
  SELECT epoch_ms(floor(ts_ms / 3600000)::BIGINT * 3600000) AS window_start,
         floor(ts_ms / 3600000)::BIGINT % 24 AS hour_of_day,
         count(*) AS book_thumbs
  FROM timed_books WHERE behavior = 'thumbs' AND ts_ms IS NOT NULL GROUP BY 1, 2
)
"""

DECODE_BOOK_ACTIONS_SQL = f"""WITH {DECODED_BOOKS_CTE}
SELECT part_no, msg_offset, user_id, book_id, book_type_id, behavior, create_time, ts FROM timed_books"""

BOOK_THUMBS_PER_HOUR_SQL = f"WITH {DECODED_BOOKS_CTE} SELECT * FROM thumbs_hourly"

HOURLY_BOOK_ACTIONS_SQL = f"""WITH {DECODED_BOOKS_CTE}
SELECT epoch_ms(floor(ts_ms / 3600000)::BIGINT * 3600000) AS window_start,
       floor(ts_ms / 3600000)::BIGINT % 24 AS hour_of_day, behavior, count(*) AS action_count
FROM timed_books WHERE ts_ms IS NOT NULL GROUP BY 1, 2, 3"""

THUMBS_INDEX_DOCUMENTS_SQL = f"""WITH {DECODED_BOOKS_CTE}
SELECT 'book_thumbs_per_hour' AS index_name, CAST(epoch_ms(window_start) AS VARCHAR) AS doc_id,
       hour_of_day, book_thumbs,
       CAST(json_object('hour_of_day', hour_of_day, 'book_thumbs', book_thumbs) AS VARCHAR) AS source
FROM thumbs_hourly"""


def _lenient_long(member: str) -> str:
    text = f"json_extract_string(value, '$.{member}')"
    return (
        f"CASE WHEN json_type(value, '$.{member}') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST({text} AS BIGINT) "
        f"WHEN json_type(value, '$.{member}') = 'VARCHAR' AND regexp_full_match({text}, {_INT}) "
        f"THEN TRY_CAST({text} AS BIGINT) END"
    )


DECODED_REGISTRATIONS_CTE = f"""
checked_registrations AS (
  SELECT *, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS ok
  FROM registrations
),
valid_registrations AS (
  SELECT topic, part_no, msg_offset, CASE WHEN ok THEN value END AS value FROM checked_registrations WHERE ok
),
decoded_registrations AS (
  SELECT topic, part_no, msg_offset,
         {_lenient_long('id')} AS id,
         CASE WHEN json_type(value, '$.username') = 'VARCHAR'
              THEN json_extract_string(value, '$.username') END AS username,
         {_lenient_long('create_time')} AS create_time
  FROM valid_registrations
),
timed_registrations AS (
  SELECT *, create_time - create_time % 1000 AS ts_ms, epoch_ms(create_time - create_time % 1000) AS ts
  FROM decoded_registrations
)
"""

DECODE_REGISTRATIONS_SQL = f"""WITH {DECODED_REGISTRATIONS_CTE}
SELECT part_no, msg_offset, id, username, create_time, ts FROM timed_registrations"""

REGISTRATION_REJECTS_SQL = f"""WITH {DECODED_REGISTRATIONS_CTE}
SELECT part_no, msg_offset, kafka_ts, value FROM checked_registrations WHERE NOT ok"""


def _distinct_ids_per_window(size_ms: int) -> str:
    return f"""WITH {DECODED_REGISTRATIONS_CTE}
SELECT epoch_ms(floor(ts_ms / {size_ms})::BIGINT * {size_ms}) AS start_time,
       epoch_ms(floor(ts_ms / {size_ms})::BIGINT * {size_ms} + {size_ms}) AS end_time,
       count(DISTINCT id) AS user_count
FROM timed_registrations WHERE ts_ms IS NOT NULL GROUP BY 1, 2"""


REGISTER_COUNT_SQL = _distinct_ids_per_window(300_000)
DAILY_DISTINCT_REGISTRATIONS_SQL = _distinct_ids_per_window(86_400_000)

TOPIC_LATE_MESSAGES_SQL = f"""WITH {DECODED_BOOKS_CTE}, {DECODED_REGISTRATIONS_CTE},
timed AS (
  SELECT topic, part_no, msg_offset, ts_ms FROM timed_books WHERE ts_ms IS NOT NULL
  UNION ALL
  SELECT topic, part_no, msg_offset, ts_ms FROM timed_registrations WHERE ts_ms IS NOT NULL
),
marked AS (
  SELECT *, max(ts_ms) OVER (PARTITION BY topic, part_no ORDER BY msg_offset
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS wm
  FROM timed
)
SELECT topic, part_no, msg_offset, epoch_ms(ts_ms) AS ts, epoch_ms(wm) AS watermark, wm - ts_ms AS behind_ms
FROM marked WHERE ts_ms <= wm"""

_LOWER_WORDS = "list_filter(regexp_split_to_array(lower(line), '[^A-Za-z0-9_]+'), lambda x: x <> '')"

WORD_COUNT_SQL = f"""SELECT word, count(*) AS n
FROM (SELECT unnest({_LOWER_WORDS}) AS word FROM text_feed) GROUP BY word"""

SPACE_WORD_COUNT_SQL = """SELECT word, count(*) AS n FROM (
  SELECT unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM text_feed) GROUP BY word"""

WHITESPACE_WORD_COUNT_SQL = r"""SELECT word, count(*) AS n FROM (
  SELECT unnest(CASE WHEN line = '' THEN ['']
                     WHEN regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[]
                     ELSE regexp_split_to_array(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]')
                END) AS word
  FROM text_feed) GROUP BY word"""

RUNNING_WORD_COUNT_SQL = f"""WITH tokens AS (
  SELECT seq, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS pos
  FROM (SELECT seq, {_LOWER_WORDS} AS words FROM text_feed)
)
SELECT seq, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY seq, pos ROWS UNBOUNDED PRECEDING) AS running_n
FROM tokens"""

TOP_WORDS_SQL = f"""WITH counts AS ({WORD_COUNT_SQL})
SELECT row_number() OVER (ORDER BY n DESC, word) AS rnk, word, n
FROM counts ORDER BY n DESC, word LIMIT 20"""

BEHAVIOR_FUNNEL_PER_DAY_SQL = f"""WITH {PARSED_BEHAVIOR_CTE}
SELECT epoch_ms(floor(event_ms / 86400000)::BIGINT * 86400000) AS day_start, item_id,
       count(*) FILTER (WHERE behavior = 'pv') AS pv_count,
       count(*) FILTER (WHERE behavior = 'cart') AS cart_count,
       count(*) FILTER (WHERE behavior = 'fav') AS fav_count,
       count(*) FILTER (WHERE behavior = 'buy') AS buy_count,
       CASE WHEN count(*) FILTER (WHERE behavior = 'pv') > 0
            THEN count(*) FILTER (WHERE behavior = 'buy') / count(*) FILTER (WHERE behavior = 'pv') END AS buy_rate
FROM decoded_behavior GROUP BY 1, 2
HAVING count(*) FILTER (WHERE behavior IN ('pv', 'cart', 'fav', 'buy')) > 0"""

HOT_CATEGORIES_TOPN_SQL = f"""WITH {PARSED_BEHAVIOR_CTE},
expanded AS (
  SELECT type_id, (floor(event_ms / 300000)::BIGINT + r.i) * 300000 AS end_ms
  FROM views, range(1, 13) r(i)
),
counted AS (
  SELECT epoch_ms(end_ms) AS window_end, type_id, count(*) AS view_count FROM expanded GROUP BY end_ms, type_id
)
SELECT window_end,
       row_number() OVER (PARTITION BY window_end ORDER BY view_count DESC, type_id) AS rnk,
       type_id, view_count
FROM counted QUALIFY rnk <= 3"""

LATE_ROWS_PER_COLLECTOR_SQL = f"""WITH {PARSED_BEHAVIOR_CTE}
SELECT nullif(regexp_extract(file_name, 'collector-(\\d+)', 1), '') AS collector,
       nullif(regexp_extract(file_name, 'dt=(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1), '') AS arrival_day,
       count(*) AS rows,
       count(*) FILTER (WHERE event_ms <= watermark_ms) AS late_rows
FROM behavior_marks GROUP BY 1, 2"""

BEHAVIOR_EVENTS_ONCE_SQL = f"""WITH {PARSED_BEHAVIOR_CTE},
numbered AS (
  SELECT *, count(*) OVER (PARTITION BY user_id, item_id, type_id, behavior, event_ms) AS copies,
         row_number() OVER (PARTITION BY user_id, item_id, type_id, behavior, event_ms ORDER BY file_name, line_no) AS nth
  FROM decoded_behavior
)
SELECT file_name, line_no, user_id, item_id, type_id, behavior, event_ms, copies FROM numbered WHERE nth = 1"""

NUMBERED_SESSIONS_CTE = f"""{PARSED_BEHAVIOR_CTE},
gaps AS (
  SELECT *, coalesce(event_ms - lag(event_ms) OVER w > 1800000, true) AS opens
  FROM decoded_behavior WINDOW w AS (PARTITION BY user_id ORDER BY event_ms, file_name, line_no)
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE opens) OVER (
    PARTITION BY user_id ORDER BY event_ms, file_name, line_no ROWS UNBOUNDED PRECEDING) AS session
  FROM gaps
)"""

USER_SESSIONS_SQL = f"""WITH {NUMBERED_SESSIONS_CTE}
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS event_count,
       count(DISTINCT item_id) AS item_count, count(*) FILTER (WHERE behavior = 'buy') AS buy_count
FROM numbered GROUP BY user_id, session"""

CART_REMINDERS_SQL = f"""WITH {NUMBERED_SESSIONS_CTE},
bounds AS (SELECT user_id, session, min(ts) AS session_start, max(ts) AS session_end FROM numbered GROUP BY ALL),
items AS (
  SELECT user_id, session, item_id, max(event_ms) FILTER (WHERE behavior = 'cart') AS carted,
         max(event_ms) FILTER (WHERE behavior = 'buy') AS bought
  FROM numbered GROUP BY ALL HAVING carted IS NOT NULL AND (bought IS NULL OR bought < carted)
)
SELECT user_id, any_value(session_start) AS session_start, any_value(session_end) AS session_end,
       list(item_id ORDER BY item_id) AS item_ids
FROM items JOIN bounds USING (user_id, session) GROUP BY user_id, session"""

BOUGHT_TOGETHER_SQL = f"""WITH {PARSED_BEHAVIOR_CTE},
buys AS (SELECT DISTINCT user_id, item_id FROM decoded_behavior WHERE behavior = 'buy'),
pairs AS (
  SELECT a.item_id, b.item_id AS other_item_id, count(*) AS user_count
  FROM buys a JOIN buys b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY user_count DESC, other_item_id) AS rnk,
       other_item_id, user_count
FROM pairs QUALIFY rnk <= 3"""

USER_RETENTION_SQL = f"""WITH {PARSED_BEHAVIOR_CTE},
days AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS day FROM decoded_behavior),
cohorts AS (SELECT user_id, min(day) AS cohort_day FROM days GROUP BY user_id),
sizes AS (SELECT cohort_day, count(*) AS users FROM cohorts GROUP BY cohort_day)
SELECT cohort_day, day - cohort_day AS days_later, count(*) AS user_count, count(*) / any_value(users) AS retention
FROM days JOIN cohorts USING (user_id) JOIN sizes USING (cohort_day) GROUP BY ALL"""

ORDER_RECONCILIATION_SQL = f"""WITH {PARSED_ORDERS_CTE},
counted AS (
  SELECT order_id, count(*) FILTER (WHERE event_type = 'create') AS creates,
         count(DISTINCT tx_id) FILTER (WHERE event_type = 'pay') AS payments,
         count(*) FILTER (WHERE event_type = 'cancel') AS cancels
  FROM decoded_orders WHERE event_type IN ('create', 'pay', 'cancel') GROUP BY order_id
)
SELECT *, payments > 1 AS paid_twice, payments > 0 AND creates = 0 AS paid_without_create,
       payments > 0 AND cancels > 0 AS paid_and_cancelled
FROM counted"""

ORDER_LATE_PAYS_SQL = f"""WITH {PARSED_ORDERS_CTE},
marks AS (
  SELECT file_name, line_no, max(event_ms) OVER (
    PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS mark
  FROM decoded_orders
),
pairs AS (
  SELECT n.pay_file_name, n.pay_line_no, n.pay_ms, n.pay_ms - n.event_ms AS latency_ms,
         (c.mark IS NULL OR n.event_ms > c.mark)
         AND (n.file_name < n.pay_file_name OR n.file_name = n.pay_file_name AND n.line_no < n.pay_line_no)
         AND coalesce(p.mark >= n.event_ms + 15000, false) AS late
  FROM next_pay n
  JOIN marks c ON c.file_name = n.file_name AND c.line_no = n.line_no
  JOIN marks p ON p.file_name = n.pay_file_name AND p.line_no = n.pay_line_no
  WHERE n.event_type = 'create'
),
pays AS (
  SELECT pay_ms, bool_or(late) AS late, bool_or(late AND latency_ms < 15000) AS wrong
  FROM pairs GROUP BY pay_file_name, pay_line_no, pay_ms
)
SELECT CAST(epoch_ms(pay_ms) AS DATE) AS pay_day, count(*) AS pays, count(*) FILTER (WHERE late) AS late_pays,
       count(*) FILTER (WHERE wrong) AS wrong_timeouts
FROM pays GROUP BY 1"""

ORDER_TIMEOUT_CORRECTIONS_SQL = f"""WITH {PARSED_ORDERS_CTE},
marks AS (
  SELECT *, max(event_ms) OVER (
    PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS mark
  FROM decoded_orders
),
creates AS (
  SELECT c.file_name, c.line_no, c.order_id, count(p.order_id) > 0 AS paid,
         coalesce(bool_or((p.file_name, p.line_no) < (c.file_name, c.line_no) OR p.mark IS NULL OR p.mark < c.event_ms + 15000)
                  FILTER (WHERE p.order_id IS NOT NULL), false) AS in_time
  FROM marks c LEFT JOIN marks p
    ON p.event_type = 'pay' AND p.order_id = c.order_id AND p.event_ms - c.event_ms < 15000
   AND (p.event_ms, p.file_name, p.line_no) > (c.event_ms, c.file_name, c.line_no)
  WHERE c.event_type = 'create' GROUP BY c.file_name, c.line_no, c.order_id
)
SELECT file_name, line_no, order_id, 1::BIGINT AS revision,
       CASE WHEN in_time THEN 'payed successfully' ELSE 'timeOut' END AS result_msg FROM creates
UNION ALL
SELECT file_name, line_no, order_id, 2, 'payed successfully' FROM creates WHERE paid AND NOT in_time"""

DAILY_REPORT_SQL = f"""WITH {PARSED_BEHAVIOR_CTE}, {PARSED_ORDERS_CTE}, {DECODED_REGISTRATIONS_CTE}, {DECODED_BOOKS_CTE},
once AS (SELECT DISTINCT user_id, item_id, type_id, behavior, event_ms FROM decoded_behavior),
events AS (
  SELECT CAST(epoch_ms(event_ms) AS DATE) AS day, behavior AS kind, user_id AS id FROM once
  UNION ALL SELECT CAST(epoch_ms(event_ms) AS DATE), 'order ' || event_type, order_id FROM decoded_orders
  UNION ALL SELECT CAST(epoch_ms(create_time) AS DATE), 'account', id FROM decoded_registrations
  UNION ALL SELECT CAST(epoch_ms(create_time) AS DATE), 'book ' || coalesce(behavior, ''), user_id FROM decoded_books
)
SELECT day AS report_day, count(*) FILTER (WHERE kind = 'pv') AS page_views,
       count(DISTINCT id) FILTER (WHERE kind NOT LIKE 'order %' AND kind NOT LIKE 'book %' AND kind <> 'account') AS active_users,
       count(DISTINCT id) FILTER (WHERE kind = 'buy') AS buyers,
       count(DISTINCT id) FILTER (WHERE kind = 'order create') AS orders_created,
       count(DISTINCT id) FILTER (WHERE kind = 'order pay') AS orders_paid,
       count(DISTINCT id) FILTER (WHERE kind = 'account') AS new_accounts,
       count(*) FILTER (WHERE kind = 'book thumbs') AS book_thumbs
FROM events WHERE day IS NOT NULL GROUP BY day"""

BY_QUERY: dict[str, str] = {
    "decode_behavior_lines": DECODE_BEHAVIOR_LINES_SQL,
    "behavior_line_rejects": BEHAVIOR_LINE_REJECTS_SQL,
    "sliding_item_counts": SLIDING_ITEM_COUNTS_SQL,
    "hot_items_topn": HOT_ITEMS_TOPN_SQL,
    "hot_items_report_job": HOT_ITEMS_REPORT_SQL,
    "hot_items_by_behavior": HOT_ITEMS_BY_BEHAVIOR_SQL,
    "hot_items_per_category": HOT_ITEMS_PER_CATEGORY_SQL,
    "hourly_behavior_counts": HOURLY_BEHAVIOR_COUNTS_SQL,
    "distinct_users_per_window": DISTINCT_USERS_PER_WINDOW_SQL,
    "behavior_late_rows": BEHAVIOR_LATE_ROWS_SQL,
    "late_views_per_window": LATE_VIEWS_PER_WINDOW_SQL,
    "decode_order_lines": DECODE_ORDER_LINES_SQL,
    "order_line_rejects": ORDER_LINE_REJECTS_SQL,
    "order_timeout_job": ORDER_TIMEOUT_SQL,
    "order_pay_pairs": ORDER_PAY_PAIRS_SQL,
    "order_outcome_rates": ORDER_OUTCOME_RATES_SQL,
    "order_watermark_audit": ORDER_WATERMARK_AUDIT_SQL,
    "decode_user_lines": DECODE_USER_LINES_SQL,
    "user_hash_export_job": USER_HASH_EXPORT_SQL,
    "decode_book_actions": DECODE_BOOK_ACTIONS_SQL,
    "book_thumbs_per_hour_job": BOOK_THUMBS_PER_HOUR_SQL,
    "hourly_book_actions": HOURLY_BOOK_ACTIONS_SQL,
    "thumbs_index_documents": THUMBS_INDEX_DOCUMENTS_SQL,
    "decode_registrations": DECODE_REGISTRATIONS_SQL,
    "registration_rejects": REGISTRATION_REJECTS_SQL,
    "register_count_job": REGISTER_COUNT_SQL,
    "daily_distinct_registrations": DAILY_DISTINCT_REGISTRATIONS_SQL,
    "topic_late_messages": TOPIC_LATE_MESSAGES_SQL,
    "socket_word_count_job": WORD_COUNT_SQL,
    "batch_word_count_job": SPACE_WORD_COUNT_SQL,
    "whitespace_word_count": WHITESPACE_WORD_COUNT_SQL,
    "running_word_count": RUNNING_WORD_COUNT_SQL,
    "top_words": TOP_WORDS_SQL,
    "behavior_funnel_per_day": BEHAVIOR_FUNNEL_PER_DAY_SQL,
    "hot_categories_topn": HOT_CATEGORIES_TOPN_SQL,
    "late_rows_per_collector": LATE_ROWS_PER_COLLECTOR_SQL,
    "behavior_events_once": BEHAVIOR_EVENTS_ONCE_SQL,
    "user_sessions_job": USER_SESSIONS_SQL,
    "user_retention_by_cohort": USER_RETENTION_SQL,
    "order_reconciliation_job": ORDER_RECONCILIATION_SQL,
    "order_late_pays": ORDER_LATE_PAYS_SQL,
    "order_timeout_corrections_job": ORDER_TIMEOUT_CORRECTIONS_SQL,
    "daily_report_job": DAILY_REPORT_SQL,
    "cart_reminder_job": CART_REMINDERS_SQL,
    "bought_together_job": BOUGHT_TOGETHER_SQL,
}
