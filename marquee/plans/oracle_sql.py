"""Independent SQL statements of what the jobs return, for DuckDB.

They run over views named after the line tables (``rating_lines``,
``title_lines``, ``probe_lines``, ``qualifying_lines``) and restate the parsing
rules with a plain per-file window, so they check the Spark jobs rather than
share code with them. Each constant is named for what it computes.
"""

from __future__ import annotations

# U+0000-U+0020 at either end of a text, as an RE2 pattern.
_TRIM = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _trim(x: str) -> str:
    return _TRIM.format(x=x)


def _int32(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') "
        f"THEN try_cast({x} AS INTEGER) END"
    )


def _date(x: str) -> str:
    parts = f"string_split({x}, '-')"
    return (
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN try_cast(printf('%04d-%02d-%02d', CAST({parts}[1] AS INTEGER), "
        f"CAST({parts}[2] AS INTEGER), CAST({parts}[3] AS INTEGER)) AS DATE) END"
    )


def _blocks(table: str) -> str:
    """Distinct lines of a block table with their header and block columns."""
    return f"""
    lines_{table} AS (
      SELECT DISTINCT source_file, line_no, value FROM {table}
    ),
    trimmed_{table} AS (
      SELECT *, {_trim('value')} AS trimmed FROM lines_{table}
    ),
    flagged_{table} AS (
      SELECT *, ends_with(trimmed, ':') AS is_header FROM trimmed_{table}
    ),
    blocks_{table} AS (
      SELECT *,
        last_value(CASE WHEN is_header THEN trimmed END IGNORE NULLS) OVER (
          PARTITION BY source_file ORDER BY line_no
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS block_header,
        last_value(CASE WHEN is_header THEN line_no END IGNORE NULLS) OVER (
          PARTITION BY source_file ORDER BY line_no
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS block_line
      FROM flagged_{table}
    ),
    keyed_{table} AS (
      SELECT *, {_int32("left(block_header, length(block_header) - 1)")} AS block_movie
      FROM blocks_{table}
    )"""


_RATING_FIELDS = f"""
    fields AS (
      SELECT *, string_split(rtrim(trimmed, ','), ',') AS f FROM keyed_rating_lines
    ),
    typed AS (
      SELECT *,
        {_int32(_trim('f[1]'))} AS customer,
        {_int32(_trim('f[2]'))} AS rating,
        {_date(_trim('f[3]'))} AS rating_date
      FROM fields
    ),
    classified AS (
      SELECT *,
        CASE
          WHEN is_header AND block_movie IS NOT NULL THEN 'header'
          WHEN is_header THEN 'bad_header'
          WHEN block_header IS NULL THEN 'orphan'
          WHEN block_movie IS NULL THEN 'no_movie'
          WHEN len(f) >= 3 AND customer IS NOT NULL AND rating IS NOT NULL
               AND rating_date IS NOT NULL THEN 'rating'
          ELSE 'bad_record'
        END AS kind
      FROM typed
    ),
    ratings AS (
      SELECT source_file, line_no, block_movie AS MovieID, customer AS CustomerID,
             rating AS Rating, rating_date AS Date
      FROM classified WHERE kind = 'rating'
    )"""

_TITLE_FIELDS = f"""
    title_trimmed AS (
      SELECT source_file, line_no, value, {_trim('value')} AS trimmed FROM title_lines
    ),
    title_parts AS (
      SELECT *, rtrim(trimmed, ',') AS body FROM title_trimmed WHERE trimmed <> ''
    ),
    title_split AS (
      SELECT *,
        CASE WHEN strpos(body, ',') > 0 THEN left(body, strpos(body, ',') - 1) ELSE body END AS p1,
        CASE WHEN strpos(body, ',') > 0 THEN substr(body, strpos(body, ',') + 1) END AS rest
      FROM title_parts
    ),
    title_split2 AS (
      SELECT *,
        CASE WHEN rest IS NULL THEN NULL
             WHEN strpos(rest, ',') > 0 THEN left(rest, strpos(rest, ',') - 1) ELSE rest END AS p2,
        CASE WHEN strpos(rest, ',') > 0 THEN substr(rest, strpos(rest, ',') + 1) END AS p3
      FROM title_split
    ),
    title_typed AS (
      SELECT source_file, line_no, value,
        {_int32(_trim('p1'))} AS MovieID,
        {_trim('p2')} AS YearOfRelease,
        coalesce({_trim('p3')}, '') AS Title,
        CASE WHEN p2 IS NULL THEN 'short'
             WHEN {_int32(_trim('p1'))} IS NULL THEN 'bad_id'
             WHEN {_trim('p2')} = 'NULL' THEN 'null_year'
             ELSE 'title' END AS kind
      FROM title_split2
    ),
    titles AS (
      SELECT MovieID, YearOfRelease, Title FROM title_typed WHERE kind = 'title'
    ),
    title_dim AS (
      SELECT MovieID, arg_min(YearOfRelease, source_file || chr(1) || lpad(CAST(line_no AS VARCHAR), 20, '0')) AS YearOfRelease,
             arg_min(Title, source_file || chr(1) || lpad(CAST(line_no AS VARCHAR), 20, '0')) AS Title,
             count(*) AS CatalogLines
      FROM title_typed WHERE kind = 'title' GROUP BY MovieID
    )"""


def _with_ratings(select: str) -> str:
    return f"WITH {_blocks('rating_lines')},{_RATING_FIELDS}\n{select}"


def _with_ratings_and_titles(select: str) -> str:
    return f"WITH {_blocks('rating_lines')},{_RATING_FIELDS},{_TITLE_FIELDS}\n{select}"


def _with_titles(select: str) -> str:
    return f"WITH {_TITLE_FIELDS}\n{select}"


PARSED_RATINGS = _with_ratings("SELECT MovieID, CustomerID, Rating, Date FROM ratings")

QUARANTINED_RATING_LINES = _with_ratings(
    "SELECT source_file, line_no, value, kind AS Reason FROM classified "
    "WHERE kind IN ('orphan', 'bad_header', 'no_movie', 'bad_record')"
)

LINE_BLOCKS = (
    f"WITH {_blocks('rating_lines')}\n"
    "SELECT source_file, line_no, value, is_header AS IsHeader, block_header AS BlockHeader "
    "FROM keyed_rating_lines"
)

RATING_BLOCK_INDEX = _with_ratings(
    """SELECT h.source_file, h.line_no, h.trimmed AS HeaderText, h.block_movie AS MovieID,
       count(c.line_no) AS LineCount, min(c.line_no) AS FirstLine, max(c.line_no) AS LastLine,
       count(CASE WHEN c.kind = 'rating' THEN 1 END) AS RatingCount
FROM classified h LEFT JOIN classified c
  ON c.source_file = h.source_file AND c.block_line = h.line_no AND NOT c.is_header
WHERE h.is_header
GROUP BY h.source_file, h.line_no, h.trimmed, h.block_movie"""
)

FILE_INGEST_AUDIT = _with_ratings(
    """, deliveries AS (
  SELECT source_file, max(file_modified) AS FileModified, max(n) AS Deliveries
  FROM (SELECT source_file, line_no, max(file_modified) AS file_modified, count(*) AS n
        FROM rating_lines GROUP BY source_file, line_no) GROUP BY source_file
)
SELECT d.source_file, d.FileModified, d.Deliveries,
  count(*) AS Lines,
  count(CASE WHEN kind = 'header' THEN 1 END) AS ValidHeaders,
  count(CASE WHEN kind = 'bad_header' THEN 1 END) AS BadHeaders,
  count(CASE WHEN kind = 'rating' THEN 1 END) AS Ratings,
  count(CASE WHEN kind = 'orphan' THEN 1 END) AS Orphans,
  count(CASE WHEN kind = 'no_movie' THEN 1 END) AS NoMovie,
  count(CASE WHEN kind = 'bad_record' THEN 1 END) AS BadRecords,
  min(rating_date) FILTER (WHERE kind = 'rating') AS FirstDate,
  max(rating_date) FILTER (WHERE kind = 'rating') AS LastDate
FROM classified c JOIN deliveries d USING (source_file)
GROUP BY d.source_file, d.FileModified, d.Deliveries"""
)

PARSED_TITLES = _with_titles("SELECT MovieID, YearOfRelease, Title FROM titles")

QUARANTINED_TITLE_LINES = _with_titles(
    "SELECT source_file, line_no, value, kind AS Reason FROM title_typed "
    "WHERE kind IN ('short', 'bad_id')"
)

TITLE_DIMENSION = _with_titles("SELECT MovieID, YearOfRelease, Title, CatalogLines FROM title_dim")

CATALOG_YEAR_VALUE_COUNTS = _with_titles(
    "SELECT YearOfRelease, count(*) AS count FROM title_typed "
    "WHERE kind IN ('title', 'null_year') GROUP BY YearOfRelease"
)

DUPLICATE_CATALOG_IDS = _with_titles(
    "SELECT MovieID, count(*) AS LineCount, count(DISTINCT Title) AS DistinctTitles, "
    "count(DISTINCT YearOfRelease) AS DistinctYears FROM title_typed "
    "WHERE kind IN ('title', 'null_year') GROUP BY MovieID HAVING count(*) >= 2"
)

MOVIE_STATS = _with_ratings(
    "SELECT MovieID, avg(Rating) AS AvgRating, count(*) AS RatingCount FROM ratings GROUP BY MovieID"
)

MOVIE_SUMMARY = _with_ratings_and_titles(
    """, stats AS (
  SELECT MovieID, avg(Rating) AS AvgRating, count(*) AS RatingCount FROM ratings GROUP BY MovieID
)
SELECT s.MovieID, s.AvgRating, s.RatingCount, t.YearOfRelease, t.Title
FROM stats s JOIN titles t USING (MovieID)"""
)

RATINGS_WITH_TITLES = _with_ratings_and_titles(
    """SELECT r.MovieID, r.CustomerID, r.Rating, strftime(r.Date, '%d-%m-%Y') AS Date,
       t.YearOfRelease, t.Title
FROM ratings r JOIN titles t USING (MovieID)"""
)

RATING_DISTRIBUTION = _with_ratings("SELECT Rating, count(*) AS count FROM ratings GROUP BY Rating")

RATING_STATS = _with_ratings(
    """SELECT 'count' AS summary, CAST(count(Rating) AS VARCHAR) AS Rating FROM ratings
UNION ALL SELECT 'mean', CAST(avg(Rating) AS VARCHAR) FROM ratings
UNION ALL SELECT 'stddev', CAST(stddev_samp(Rating) AS VARCHAR) FROM ratings
UNION ALL SELECT 'min', CAST(min(Rating) AS VARCHAR) FROM ratings
UNION ALL SELECT 'max', CAST(max(Rating) AS VARCHAR) FROM ratings"""
)

RELEASE_YEAR_DISTRIBUTION = _with_ratings_and_titles(
    """, stats AS (SELECT MovieID FROM ratings GROUP BY MovieID)
SELECT t.YearOfRelease, count(*) AS count FROM stats s JOIN titles t USING (MovieID)
GROUP BY t.YearOfRelease ORDER BY t.YearOfRelease"""
)

RATING_COUNT = _with_ratings("SELECT count(*) AS RatingCount FROM ratings")

RATINGS_OUTSIDE_SCALE = _with_ratings(
    "SELECT source_file, line_no, MovieID, CustomerID, Rating, Date FROM ratings "
    "WHERE Rating < 1 OR Rating > 5"
)


def _star_counts(key: str, source: str) -> str:
    stars = ", ".join(f"count(*) FILTER (WHERE Rating = {v}) AS N{v}" for v in range(1, 6))
    return (
        f"SELECT {key}, {stars}, count(*) FILTER (WHERE Rating NOT IN (1, 2, 3, 4, 5)) AS NOther, "
        f"count(*) AS Total FROM {source} GROUP BY 1"
    )


MOVIE_RATING_HISTOGRAM = _with_ratings(_star_counts("MovieID", "ratings"))

YEARLY_RATING_DISTRIBUTION = _with_ratings(
    _star_counts("CAST(year(Date) AS INTEGER) AS RatingYear", "ratings")
)

CUSTOMER_ACTIVITY = _with_ratings(
    "SELECT CustomerID, count(*) AS RatingCount, avg(Rating) AS AvgRating, "
    "count(DISTINCT MovieID) AS DistinctMovies, min(Date) AS FirstDate, max(Date) AS LastDate "
    "FROM ratings GROUP BY CustomerID"
)

MONTHLY_RATING_TREND = _with_ratings(
    "SELECT CAST(date_trunc('month', Date) AS DATE) AS Month, count(*) AS RatingCount, "
    "avg(Rating) AS AvgRating, count(DISTINCT CustomerID) AS DistinctCustomers, "
    "count(DISTINCT MovieID) AS DistinctMovies FROM ratings GROUP BY 1"
)

DAILY_RATING_COUNTS = _with_ratings(
    "SELECT Date, count(*) AS RatingCount, avg(Rating) AS AvgRating FROM ratings GROUP BY Date"
)

WEEKDAY_RATING_PROFILE = _with_ratings(
    "SELECT CAST(isodow(Date) AS INTEGER) AS Weekday, count(*) AS RatingCount, "
    "avg(Rating) AS AvgRating FROM ratings GROUP BY 1"
)

MOVIE_MONTHLY_COUNTS = _with_ratings(
    "SELECT MovieID, CAST(date_trunc('month', Date) AS DATE) AS Month, count(*) AS RatingCount, "
    "avg(Rating) AS AvgRating FROM ratings GROUP BY 1, 2"
)

MOVIE_RATING_SPAN = _with_ratings(
    "SELECT MovieID, min(Date) AS FirstDate, max(Date) AS LastDate, "
    "count(DISTINCT Date) AS ActiveDays FROM ratings GROUP BY MovieID"
)

MOVIE_RATING_SPREAD = _with_ratings(
    "SELECT MovieID, stddev_samp(Rating) AS StdDev, "
    "CAST(quantile_cont(Rating, 0.5) AS DOUBLE) AS Median, min(Rating) AS MinRating, "
    "max(Rating) AS MaxRating FROM ratings GROUP BY MovieID"
)

DUPLICATE_RATING_PAIRS = _with_ratings(
    "SELECT MovieID, CustomerID, count(*) AS Versions, count(DISTINCT Rating) AS DistinctRatings, "
    "min(Date) AS FirstDate, max(Date) AS LastDate FROM ratings GROUP BY 1, 2 HAVING count(*) >= 2"
)

CUSTOMER_RATING_BIAS = _with_ratings(
    """, means AS (SELECT MovieID, avg(Rating) AS m FROM ratings GROUP BY MovieID)
SELECT CustomerID, count(*) AS RatingCount, avg(Rating - m) AS MeanDeviation
FROM ratings JOIN means USING (MovieID) GROUP BY CustomerID"""
)

TOP_RATED_MOVIES = _with_ratings(
    """, stats AS (SELECT MovieID, avg(Rating) AS AvgRating, count(*) AS RatingCount
               FROM ratings GROUP BY MovieID HAVING count(*) >= 50)
SELECT CAST(row_number() OVER (ORDER BY AvgRating DESC, RatingCount DESC, MovieID) AS INTEGER) AS Rank,
       MovieID, AvgRating, RatingCount
FROM stats ORDER BY Rank LIMIT 100"""
)

MOST_RATED_MOVIES = _with_ratings(
    """, stats AS (SELECT MovieID, count(*) AS RatingCount FROM ratings GROUP BY MovieID)
SELECT CAST(row_number() OVER (ORDER BY RatingCount DESC, MovieID) AS INTEGER) AS Rank,
       MovieID, RatingCount
FROM stats ORDER BY Rank LIMIT 100"""
)

TOP_MOVIES_PER_RELEASE_YEAR = _with_ratings_and_titles(
    """, stats AS (SELECT MovieID, avg(Rating) AS AvgRating, count(*) AS RatingCount
               FROM ratings GROUP BY MovieID HAVING count(*) >= 20),
ranked AS (
  SELECT d.YearOfRelease, s.MovieID, s.AvgRating, s.RatingCount,
         CAST(row_number() OVER (PARTITION BY d.YearOfRelease
              ORDER BY s.AvgRating DESC, s.RatingCount DESC, s.MovieID) AS INTEGER) AS Rank
  FROM stats s JOIN title_dim d USING (MovieID))
SELECT YearOfRelease, Rank, MovieID, AvgRating, RatingCount FROM ranked WHERE Rank <= 10"""
)

MOVIE_ROLLING_28_DAY_COUNTS = _with_ratings(
    """, daily AS (SELECT MovieID, Date, count(*) AS n, sum(Rating) AS s FROM ratings GROUP BY 1, 2)
SELECT MovieID, Date,
  sum(n) OVER w AS Ratings28d, sum(s) OVER w / sum(n) OVER w AS Avg28d
FROM daily
WINDOW w AS (PARTITION BY MovieID ORDER BY Date
             RANGE BETWEEN INTERVAL 27 DAYS PRECEDING AND CURRENT ROW)"""
)

CUSTOMER_FIRST_MONTH_COHORTS = _with_ratings(
    """, active AS (SELECT DISTINCT CustomerID, CAST(date_trunc('month', Date) AS DATE) AS Month FROM ratings),
cohort AS (SELECT CustomerID, min(Month) AS CohortMonth FROM active GROUP BY CustomerID),
sizes AS (SELECT CohortMonth, count(*) AS CohortSize FROM cohort GROUP BY CohortMonth)
SELECT c.CohortMonth,
  CAST(date_diff('month', c.CohortMonth, a.Month) AS INTEGER) AS MonthsSince,
  s.CohortSize, count(*) AS ActiveCustomers
FROM active a JOIN cohort c USING (CustomerID) JOIN sizes s USING (CohortMonth)
GROUP BY 1, 2, 3"""
)

CUSTOMER_RATING_SESSIONS = _with_ratings(
    """, days AS (SELECT CustomerID, Date, count(*) AS n FROM ratings GROUP BY 1, 2),
gaps AS (SELECT *, CASE WHEN lag(Date) OVER (PARTITION BY CustomerID ORDER BY Date) IS NULL
                      OR date_diff('day', lag(Date) OVER (PARTITION BY CustomerID ORDER BY Date), Date) > 7
                    THEN 1 ELSE 0 END AS start FROM days),
sessions AS (SELECT *, sum(start) OVER (PARTITION BY CustomerID ORDER BY Date
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM gaps)
SELECT CustomerID, min(Date) AS SessionStart, max(Date) AS SessionEnd,
       sum(n) AS Ratings, count(*) AS ActiveDays
FROM sessions GROUP BY CustomerID, session"""
)

RELEASE_YEAR_RATING_SUMMARY = _with_ratings_and_titles(
    """, years AS (SELECT DISTINCT MovieID, YearOfRelease FROM titles)
SELECT y.YearOfRelease, count(*) AS RatingCount, avg(r.Rating) AS AvgRating,
       count(DISTINCT r.MovieID) AS MovieCount
FROM ratings r JOIN years y USING (MovieID) GROUP BY y.YearOfRelease"""
)

RATING_BY_MOVIE_AGE = _with_ratings_and_titles(
    """SELECT CAST(year(r.Date) - CAST(d.YearOfRelease AS INTEGER) AS INTEGER) AS Age,
       count(*) AS RatingCount, avg(r.Rating) AS AvgRating
FROM ratings r JOIN title_dim d USING (MovieID)
WHERE regexp_full_match(d.YearOfRelease, '[0-9]{4}') GROUP BY 1"""
)

RATINGS_BEFORE_RELEASE = _with_ratings_and_titles(
    """SELECT r.MovieID, d.YearOfRelease,
       count(*) FILTER (WHERE year(r.Date) < CAST(d.YearOfRelease AS INTEGER)) AS EarlyRatings,
       count(*) AS RatingCount
FROM ratings r JOIN title_dim d USING (MovieID)
WHERE regexp_full_match(d.YearOfRelease, '[0-9]{4}')
GROUP BY 1, 2 HAVING count(*) FILTER (WHERE year(r.Date) < CAST(d.YearOfRelease AS INTEGER)) >= 1"""
)

UNRATED_TITLES = _with_ratings_and_titles(
    "SELECT MovieID, YearOfRelease, Title FROM titles "
    "WHERE MovieID NOT IN (SELECT MovieID FROM ratings)"
)

UNCATALOGUED_MOVIES = _with_ratings_and_titles(
    """, rated AS (SELECT MovieID, count(*) AS RatingCount FROM ratings GROUP BY MovieID)
SELECT MovieID,
  CASE WHEN EXISTS (SELECT 1 FROM title_typed t WHERE t.MovieID = rated.MovieID AND t.kind = 'null_year')
       THEN 'unknown_year' ELSE 'missing' END AS Reason,
  RatingCount
FROM rated WHERE MovieID NOT IN (SELECT MovieID FROM titles)"""
)

PROBE_PAIRS = (
    f"WITH {_blocks('probe_lines')}\n"
    f"SELECT DISTINCT block_movie AS MovieID, {_int32('trimmed')} AS CustomerID "
    f"FROM keyed_probe_lines WHERE NOT is_header AND block_movie IS NOT NULL "
    f"AND {_int32('trimmed')} IS NOT NULL"
)

QUALIFYING_PAIRS = (
    f"WITH {_blocks('qualifying_lines')},\n"
    "q AS (SELECT *, string_split(rtrim(trimmed, ','), ',') AS f FROM keyed_qualifying_lines\n"
    "      WHERE NOT is_header AND block_movie IS NOT NULL)\n"
    f"SELECT DISTINCT block_movie AS MovieID, {_int32(_trim('f[1]'))} AS CustomerID, "
    f"{_date(_trim('f[2]'))} AS Date FROM q "
    f"WHERE {_int32(_trim('f[1]'))} IS NOT NULL AND {_date(_trim('f[2]'))} IS NOT NULL"
)

CURRENT_RATINGS = _with_ratings(
    """, versions AS (
  SELECT r.*, c.file_modified FROM ratings r
  JOIN (SELECT DISTINCT source_file, line_no, file_modified FROM rating_lines) c USING (source_file, line_no)
)
SELECT MovieID, CustomerID,
  arg_max(Rating, (Date, file_modified, source_file, line_no)) AS Rating,
  arg_max(Date, (Date, file_modified, source_file, line_no)) AS Date,
  count(*) AS Versions
FROM versions GROUP BY MovieID, CustomerID"""
)

PROBE_ANSWERS = (
    CURRENT_RATINGS.replace(
        "SELECT MovieID, CustomerID,\n  arg_max(Rating",
        f""", {_blocks('probe_lines')},
probe AS (
  SELECT DISTINCT block_movie AS MovieID, {_int32('trimmed')} AS CustomerID
  FROM keyed_probe_lines WHERE NOT is_header AND block_movie IS NOT NULL
    AND {_int32('trimmed')} IS NOT NULL
),
current AS (
SELECT MovieID, CustomerID,
  arg_max(Rating""",
    )
    + """
)
SELECT c.MovieID, c.CustomerID, c.Rating, c.Date FROM current c JOIN probe p USING (MovieID, CustomerID)"""
)

_ARRIVALS = """(SELECT r.*, l.file_modified FROM ratings r JOIN
  (SELECT DISTINCT source_file, line_no, file_modified FROM rating_lines) l USING (source_file, line_no))"""

LATEST_DELIVERY_CHANGES = _with_ratings(
    f"""SELECT MovieID, count(*) FILTER (NOT latest) AS OldRatingCount, count(*) AS NewRatingCount,
         avg(Rating) FILTER (NOT latest) AS OldAvgRating, avg(Rating) AS NewAvgRating
       FROM (SELECT *, file_modified = (SELECT max(file_modified) FROM rating_lines) AS latest FROM {_ARRIVALS})
       GROUP BY MovieID HAVING bool_or(latest)"""
)

RATING_HISTORY = _with_ratings(
    f"""SELECT MovieID, CustomerID, Rating, Date AS ValidFrom,
         lead(Date) OVER (PARTITION BY MovieID, CustomerID ORDER BY Date) AS ValidTo
       FROM (SELECT * FROM {_ARRIVALS} QUALIFY row_number() OVER (
         PARTITION BY MovieID, CustomerID, Date ORDER BY file_modified DESC, source_file DESC, line_no DESC) = 1)"""
)

RATING_PRIOR_RECORD = _with_ratings(
    """SELECT MovieID, CustomerID, Rating, Date,
         count(*) OVER movie AS MovieRatingsBefore, avg(Rating) OVER movie AS MovieAvgBefore,
         count(*) OVER customer AS CustomerRatingsBefore, avg(Rating) OVER customer AS CustomerAvgBefore
       FROM ratings WINDOW
         movie AS (PARTITION BY MovieID ORDER BY Date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING),
         customer AS (PARTITION BY CustomerID ORDER BY Date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)"""
)
