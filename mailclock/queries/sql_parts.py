"""DuckDB common table expressions (CTEs) shared by the ``*_SQL`` statements."""

AUDIENCE_CTE = """
audience AS (
    SELECT l.userid, l.myslocaleid, u.listid
    FROM locales l JOIN mail_users u ON u.id = l.userid
    WHERE u.listid = 1 AND l.myscountryid = 22
      AND EXISTS (SELECT 1 FROM optins o WHERE o.userid = u.id AND o.mysoptinprefid <> 3))"""

STORED_CELLS_CTE = """
cells AS (
    SELECT userid, for_weekday AS weekday, for_hourofday AS hour, count_opens AS n
    FROM stored_counts
    WHERE userid IS NOT NULL AND for_weekday IS NOT NULL AND for_hourofday IS NOT NULL
      AND count_opens IS NOT NULL)"""

# Add the weekday and hour to each event. DuckDB weekdays are zero-based.
EVENTS_CTE = """
slotted AS (SELECT *, (dayofweek(dt) + 1)::INT AS weekday, hour(dt)::INT AS hour FROM activity)"""

COUNTED_OPENS_CTE = f"""{EVENTS_CTE},
counted AS (
    SELECT * FROM slotted
    WHERE listid = 1 AND probeid <> 0 AND dt > TIMESTAMP '2023-11-02'
      AND userid IN (SELECT userid FROM taxonomy WHERE mails_viewed > 2))"""

FRESH_COUNTS_CTE = f"""{COUNTED_OPENS_CTE},
fresh AS (
    SELECT userid, listid, weekday AS for_weekday, hour AS for_hourofday,
           count(*) AS count_opens, max(dt) AS last_dt
    FROM counted WHERE userid IN (SELECT userid FROM stored_classification) GROUP BY ALL)"""

# PREFERRED_TIMES_CTE and FALLBACK_CTE depend on ``cells (userid, weekday, hour, n)``.
PREFERRED_TIMES_CTE = """
personal AS (
    SELECT userid,
           first(weekday ORDER BY n DESC, weekday, hour) AS weekday,
           first(hour ORDER BY n DESC, weekday, hour) AS hour,
           first(cells.hour ORDER BY n DESC, cells.hour) AS any_day_hour,
           sum(n)::BIGINT AS opens
    FROM cells GROUP BY userid)"""

FALLBACK_CTE = """
busiest AS (SELECT weekday, hour FROM cells GROUP BY ALL ORDER BY count(*) DESC, weekday, hour LIMIT 1),
fallback AS (
    SELECT (SELECT weekday FROM busiest) AS weekday,
           (SELECT hour FROM busiest) AS hour,
           (SELECT hour FROM cells GROUP BY hour ORDER BY count(*) DESC, hour LIMIT 1) AS any_day_hour)"""


def ranked_times_cte(name: str, order_by: str) -> str:
    """Build CTEs that select each user's top send times from ``cells``, ranked by ``order_by``."""
    return f"""
{name}_day AS (
    SELECT userid, weekday FROM cells GROUP BY userid, weekday
    QUALIFY row_number() OVER (PARTITION BY userid ORDER BY {order_by}, weekday) = 1),
{name}_hour AS (
    SELECT userid, hour FROM cells JOIN {name}_day USING (userid, weekday) GROUP BY userid, hour
    QUALIFY row_number() OVER (PARTITION BY userid ORDER BY {order_by}, hour) = 1),
{name}_any_day AS (
    SELECT userid, hour AS any_day_hour FROM cells GROUP BY userid, hour
    QUALIFY row_number() OVER (PARTITION BY userid ORDER BY {order_by}, hour) = 1),
{name} AS (SELECT * FROM {name}_day JOIN {name}_hour USING (userid) JOIN {name}_any_day USING (userid))"""


AUDIENCE_CELLS_CTE = f"""{AUDIENCE_CTE}, {COUNTED_OPENS_CTE},
cells AS (
    SELECT userid, weekday, hour, count(*) AS n
    FROM counted WHERE userid IN (SELECT userid FROM audience) GROUP BY ALL)"""

# Depends on the ``audience``, ``personal`` and ``fallback`` CTEs.
CLASSIFIED_CTE = """
classified AS (
    SELECT a.*,
           coalesce(p.weekday, (SELECT weekday FROM fallback))::VARCHAR AS preferred_weekday,
           coalesce(p.hour, (SELECT hour FROM fallback))::VARCHAR AS preferred_hour,
           coalesce(p.any_day_hour, (SELECT any_day_hour FROM fallback))::VARCHAR AS perfect_hour,
           (p.userid IS NULL)::INT AS has_default
    FROM audience a LEFT JOIN personal p ON p.userid = a.userid)"""

REBUILD_CTE = (
    f"{AUDIENCE_CELLS_CTE}, {PREFERRED_TIMES_CTE}, {FALLBACK_CTE}, {CLASSIFIED_CTE}"
)

LAUNCHED_OPENS_CTE = f"""{EVENTS_CTE},
launched AS (
    SELECT e.*, c.run_dt FROM slotted e JOIN campaigns c ON c.id = e.campaignid
    WHERE e.probeid < 0 AND e.dt IS NOT NULL AND c.run_dt <> TIMESTAMP '1900-01-01')"""

MAILS_CTE = """
sends AS (
    SELECT userid, campaignid, min(dt) AS sent_dt FROM activity
    WHERE probeid = 0 AND userid IS NOT NULL AND campaignid IS NOT NULL AND dt IS NOT NULL
    GROUP BY ALL),
mails AS (
    SELECT s.userid, s.campaignid, s.sent_dt,
           min(a.dt) FILTER (a.probeid < 0) AS first_open_dt,
           min(a.dt) FILTER (a.probeid > 0) AS first_click_dt
    FROM sends s LEFT JOIN activity a
      ON a.userid = s.userid AND a.campaignid = s.campaignid AND a.dt >= s.sent_dt
    GROUP BY ALL)"""

# DuckDB has no XML parser. These regexes handle a flat parameter list, whether complete or truncated.
_PARAM_PATTERN = r"""<PARAM NAME="([^"]*)">(?:<!\[CDATA\[(.*?)\]\]>|([^<]*))</PARAM>"""


def _extract_parameter_sql(name: str) -> str:
    first_match = f"""list_filter(elements, lambda e: starts_with(e, '<PARAM NAME="{name.upper()}"'))[1]"""
    return rf"CASE WHEN readable THEN nullif(regexp_replace({first_match}, '(?s){_PARAM_PATTERN}', '\2\3'), '') END AS {name}"


PARSED_TRIGGERS_CTE = rf"""
split AS (
    SELECT *, regexp_extract_all(xml, '(?s){_PARAM_PATTERN}') AS elements,
           coalesce(regexp_full_match(xml, '(?s)<NONAME><PARAMS>(\s*{_PARAM_PATTERN})*\s*</PARAMS></NONAME>'), false)
               AS readable
    FROM stored_triggers),
parsed AS (
    SELECT * EXCLUDE (elements),
           {_extract_parameter_sql("preferred_weekday")},
           {_extract_parameter_sql("preferred_hour")},
           {_extract_parameter_sql("perfect_hour")}
    FROM split),
live AS (
    SELECT * FROM parsed
    WHERE readable AND enabled = 1 AND state = 0 AND campaignid IS NOT NULL AND start_dt IS NOT NULL)"""

MATCHED_RECIPIENTS_CTE = f"""{PARSED_TRIGGERS_CTE},
matched AS (
    SELECT campaignid, start_dt, userid
    FROM live JOIN stored_classification USING (preferred_weekday, preferred_hour) WHERE userid IS NOT NULL
    UNION
    SELECT campaignid, start_dt, userid
    FROM live JOIN stored_classification USING (perfect_hour) WHERE userid IS NOT NULL)"""
