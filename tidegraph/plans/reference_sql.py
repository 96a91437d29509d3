"""Reference SQL for the named queries, written for DuckDB over views named
after the input tables (``users``, ``connections``, ...).

Each constant states what its query returns in plain SQL, independently of
the DataFrame implementation; the tests run both and compare.  Iterative
queries are unrolled (five PageRank rounds as five CTEs).  Queries whose
result is not fixed (Louvain, weight search draws, append times) have none.
"""

from __future__ import annotations

# --- shared fragments -------------------------------------------------------------------

EDGES = """e AS (SELECT user_a, user_b FROM connections WHERE user_a IS NOT NULL AND user_b IS NOT NULL)"""

PAIRS = """p AS (SELECT DISTINCT least(user_a, user_b) AS u, greatest(user_a, user_b) AS v FROM e),
pp AS (SELECT u, v FROM p WHERE u <> v),
nb AS (SELECT u AS src, v AS dst FROM pp UNION ALL SELECT v AS src, u AS dst FROM pp),
vv AS (SELECT u AS id FROM p UNION SELECT v FROM p),
deg AS (SELECT vv.id, count(nb.dst) AS d FROM vv LEFT JOIN nb ON nb.src = vv.id GROUP BY vv.id)"""


def _pagerank_rounds(links: str, vertices: str, prefix: str = "r", rounds: int = 5, extra: str = "") -> str:
    """CTEs ``<prefix>0`` .. ``<prefix>5`` of a fixed-round PageRank over
    ``links (src, dst, w)`` and ``vertices (id)`` with ``n (n)``."""
    parts = [f"{prefix}0 AS (SELECT id, 1.0::DOUBLE / n.n AS r FROM {vertices}, n)"]
    for i in range(1, rounds + 1):
        lost = ""
        if extra == "redistribute":
            lost = (f" + coalesce((SELECT sum(q.r) FROM {prefix}{i-1} q WHERE q.id NOT IN "
                    f"(SELECT src FROM {links})), 0) / n.n")
        parts.append(
            f"{prefix}{i} AS (SELECT x.id, 0.15 / n.n + 0.85 * (coalesce(f.flow, 0){lost}) AS r "
            f"FROM {vertices} x CROSS JOIN n LEFT JOIN (SELECT l.dst, sum(q.r * l.w) AS flow "
            f"FROM {links} l JOIN {prefix}{i-1} q ON l.src = q.id GROUP BY l.dst) f ON f.dst = x.id)")
    return ",\n".join(parts)


DIRECTED_PAGERANK = EDGES + """,
v AS (SELECT user_a AS id FROM e UNION SELECT user_b FROM e),
n AS (SELECT count(*)::DOUBLE AS n FROM v),
od AS (SELECT user_a AS id, count(*)::DOUBLE AS o FROM e GROUP BY user_a),
l AS (SELECT e.user_a AS src, e.user_b AS dst, 1.0 / od.o AS w FROM e JOIN od ON e.user_a = od.id),
""" + _pagerank_rounds("l", "v")

AS_OF = "TIMESTAMP '2026-01-01 00:00:00'"

USER_METRICS = f"""conn AS (SELECT id, count(*) AS c FROM (SELECT user_a AS id FROM e UNION ALL SELECT user_b FROM e) GROUP BY id),
act AS (SELECT user_id, count(*) AS pc, max(created_at) AS latest FROM posts WHERE user_id IS NOT NULL GROUP BY user_id),
um AS (SELECT u.user_id, u.name, u.username, coalesce(conn.c, 0)::BIGINT AS total_connections,
              coalesce(act.pc, 0)::BIGINT AS post_count,
              CASE WHEN act.latest IS NULL OR date_diff('day', CAST(act.latest AS DATE), CAST({AS_OF} AS DATE)) < 0
                   THEN 0.0::DOUBLE
                   ELSE 1.0 / (date_diff('day', CAST(act.latest AS DATE), CAST({AS_OF} AS DATE)) + 1) END AS recency_score
       FROM users u LEFT JOIN conn ON conn.id = u.user_id LEFT JOIN act ON act.user_id = u.user_id)"""

WEIGHTS = """arms AS (SELECT * FROM (VALUES ('control'), ('treatment')) t(arm)),
wt AS (SELECT arms.arm, coalesce(rw.w_mutual, 0.5) AS wm, coalesce(rw.w_influence, 0.3) AS wi,
              coalesce(rw.w_activity, 0.1) AS wa, coalesce(rw.w_recency, 0.1) AS wr
       FROM arms LEFT JOIN ranking_weights rw ON rw.experiment_variant = arms.arm)"""


def _recommendations(edges: str = "e", ranks: str = "r5") -> str:
    return f"""paths AS (SELECT e1.user_a AS a, e2.user_b AS c, count(*) AS mf FROM {edges} e1 JOIN {edges} e2
                  ON e1.user_b = e2.user_a WHERE e1.user_a <> e2.user_b GROUP BY 1, 2),
cand AS (SELECT * FROM paths WHERE NOT EXISTS (SELECT 1 FROM {edges} x WHERE x.user_a = paths.a AND x.user_b = paths.c)),
recs AS (SELECT cand.a AS user_id, cand.c AS recommended_user_id, cand.mf::BIGINT AS mutual_friends,
                pr.r AS pagerank, arm AS experiment_variant,
                wm * cand.mf + wi * 100.0 * pr.r + wa * (coalesce(um.total_connections, 0) + coalesce(um.post_count, 0))
                + wr * coalesce(um.recency_score, 0) AS recommendation_score
         FROM cand JOIN {ranks} pr ON pr.id = cand.c LEFT JOIN um ON um.user_id = cand.c
         JOIN wt ON wt.arm = CASE WHEN cand.a % 2 = 0 THEN 'control' ELSE 'treatment' END)"""


RECOMMENDATIONS = "WITH " + DIRECTED_PAGERANK + ",\n" + USER_METRICS + ",\n" + WEIGHTS + ",\n" + _recommendations()

SERVED_USERS = """su AS (SELECT s.* FROM user_state s WHERE s.user_id NOT IN (SELECT id FROM r5)
       UNION ALL
       SELECT r5.id AS user_id, coalesce(u.name, '') AS name, coalesce(u.username, '') AS username, r5.r AS pagerank_score
       FROM r5 LEFT JOIN users u ON u.user_id = r5.id)"""

SERVED_RECS = """nr AS (SELECT user_id, recommended_user_id, recommendation_score AS score FROM recs
       WHERE user_id IN (SELECT user_id FROM su)),
sr AS (SELECT o.* FROM rec_state o WHERE NOT EXISTS (SELECT 1 FROM nr WHERE nr.user_id = o.user_id
                                                     AND nr.recommended_user_id = o.recommended_user_id)
       UNION ALL SELECT * FROM nr)"""

# --- per-query SQL ---------------------------------------------------------------------

DEGREES_SQL = "WITH " + EDGES + """
SELECT id AS user_id, sum(o)::BIGINT AS out_degree, sum(i)::BIGINT AS in_degree, (sum(o) + sum(i))::BIGINT AS total_connections
FROM (SELECT user_a AS id, 1 AS o, 0 AS i FROM e UNION ALL SELECT user_b, 0, 1 FROM e) GROUP BY id"""

POST_ACTIVITY_SQL = """SELECT user_id, count(*) AS post_count, max(created_at) AS latest_post_date
FROM posts WHERE user_id IS NOT NULL GROUP BY user_id"""

UNDIRECTED_EDGES_SQL = "WITH " + EDGES + """
SELECT DISTINCT least(user_a, user_b) AS u, greatest(user_a, user_b) AS v FROM e"""

DEGREE_CENTRALITY_SQL = "WITH " + EDGES + ",\n" + PAIRS + """
SELECT deg.id AS user_id, deg.d AS degree,
       CASE WHEN (SELECT count(*) FROM vv) = 1 THEN 1.0 ELSE deg.d / ((SELECT count(*) FROM vv) - 1)::DOUBLE END AS centrality
FROM deg"""

CLUSTERING_COEFFICIENTS_SQL = "WITH " + EDGES + ",\n" + PAIRS + """,
tri AS (SELECT a.src AS id, count(*) AS t FROM nb a JOIN nb b ON a.src = b.src AND a.dst < b.dst
        JOIN pp ON pp.u = least(a.dst, b.dst) AND pp.v = greatest(a.dst, b.dst) GROUP BY a.src)
SELECT deg.id AS user_id, deg.d AS degree, coalesce(tri.t, 0)::BIGINT AS triangles,
       CASE WHEN deg.d < 2 THEN 0.0 ELSE 2.0 * coalesce(tri.t, 0) / (deg.d * (deg.d - 1)) END AS coefficient
FROM deg LEFT JOIN tri ON tri.id = deg.id"""

GRAPH_CLUSTERING_SUMMARY_SQL = "WITH cc AS (" + CLUSTERING_COEFFICIENTS_SQL + """)
SELECT count(*) AS vertices, (coalesce(sum(triangles), 0) / 3)::BIGINT AS triangles, avg(coefficient) AS average_clustering FROM cc"""

EDGE_SPLIT_SQL = "WITH " + EDGES + """
SELECT user_a, user_b,
       CASE WHEN ('0x' || substr(md5('42:' || user_a || ':' || user_b), 1, 8))::UBIGINT % 100 >= 80
            THEN 'test' ELSE 'train' END AS split FROM e"""

INFLUENCE_RANK_JOB_SQL = "WITH " + DIRECTED_PAGERANK + "\nSELECT id AS user_id, r AS pagerank FROM r5"

INFLUENCE_LOG_APPEND_SQL = "WITH " + DIRECTED_PAGERANK + "\nSELECT id AS user_id, r AS score FROM r5"

PAGERANK_REDISTRIBUTED_SQL = "WITH " + EDGES + """,
v AS (SELECT user_a AS id FROM e UNION SELECT user_b FROM e),
n AS (SELECT count(*)::DOUBLE AS n FROM v),
od AS (SELECT user_a AS id, count(*)::DOUBLE AS o FROM e GROUP BY user_a),
l AS (SELECT e.user_a AS src, e.user_b AS dst, 1.0 / od.o AS w FROM e JOIN od ON e.user_a = od.id),
""" + _pagerank_rounds("l", "v", extra="redistribute") + "\nSELECT id AS user_id, r AS pagerank FROM r5"

GRAPH_SUMMARY_SQL = "WITH " + DIRECTED_PAGERANK + """
SELECT (SELECT count(*) FROM v) AS nodes, (SELECT count(*) FROM e) AS edges, (SELECT max(r) FROM r5) AS top_pagerank"""

FEATURE_JOB_SQL = "WITH " + EDGES + ",\n" + USER_METRICS + "\nSELECT * FROM um"

RECOMMENDATION_JOB_SQL = RECOMMENDATIONS + "\nSELECT * FROM recs"

RECOMMENDATIONS_TOP10_SQL = RECOMMENDATIONS + """
SELECT user_id, recommended_user_id, mutual_friends, pagerank, experiment_variant, recommendation_score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY recommendation_score DESC, recommended_user_id) AS rn FROM recs)
WHERE rn <= 10"""

CAPPED_MUTUAL_FRIENDS_SQL = "WITH " + EDGES + """,
dg AS (SELECT id, count(*) AS d FROM (SELECT user_a AS id FROM e UNION ALL SELECT user_b FROM e) GROUP BY id),
paths AS (SELECT e1.user_a AS a, e2.user_b AS c, count(*) AS mf FROM e e1 JOIN e e2 ON e1.user_b = e2.user_a
          JOIN dg ON dg.id = e1.user_b WHERE e1.user_a <> e2.user_b AND dg.d <= 1000 GROUP BY 1, 2)
SELECT a AS user_id, c AS recommended_user_id, mf AS mutual_friends FROM paths
WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.user_a = paths.a AND e.user_b = paths.c)"""

LOAD_SERVED_USERS_SQL = "WITH " + DIRECTED_PAGERANK + ",\n" + SERVED_USERS + "\nSELECT * FROM su"

LOAD_SERVED_RECS_SQL = (RECOMMENDATIONS + ",\n" + SERVED_USERS + ",\n" + SERVED_RECS
                        + "\nSELECT user_id, recommended_user_id, score FROM sr")

REFRESH_JOB_SQL = LOAD_SERVED_RECS_SQL

TYPES = """it AS (SELECT post_id, user_id, lower(trim(type)) AS t FROM interactions)"""

POST_ENGAGEMENT_SCORES_SQL = "WITH " + TYPES + """,
cnt AS (SELECT post_id, count(*) FILTER (WHERE t = 'like') AS likes, count(*) FILTER (WHERE t = 'comment') AS comments,
               count(*) FILTER (WHERE t = 'share') AS shares FROM it WHERE post_id IS NOT NULL GROUP BY post_id)
SELECT p.post_id, p.user_id, coalesce(likes, 0) AS likes, coalesce(comments, 0) AS comments, coalesce(shares, 0) AS shares,
       coalesce(likes, 0) + 2 * coalesce(comments, 0) + 3 * coalesce(shares, 0) AS engagement_score
FROM posts p LEFT JOIN cnt ON cnt.post_id = p.post_id"""

AUTHOR_ENGAGEMENT_SCORES_SQL = "WITH pe AS (" + POST_ENGAGEMENT_SCORES_SQL + """)
SELECT user_id, count(*) AS posts, sum(engagement_score)::BIGINT AS engagement_score FROM pe WHERE user_id IS NOT NULL GROUP BY user_id"""

INTERACTION_GRAPH_SQL = "WITH " + TYPES + """
SELECT it.user_id AS user_a, p.user_id AS user_b,
       sum(CASE t WHEN 'like' THEN 1 WHEN 'comment' THEN 2 WHEN 'share' THEN 3 ELSE 0 END)::BIGINT AS weight
FROM it JOIN posts p ON p.post_id = it.post_id
WHERE it.user_id IS NOT NULL AND p.user_id IS NOT NULL AND it.user_id <> p.user_id
GROUP BY 1, 2 HAVING sum(CASE t WHEN 'like' THEN 1 WHEN 'comment' THEN 2 WHEN 'share' THEN 3 ELSE 0 END) > 0"""

WEIGHTED_PAGERANK_SQL = "WITH g AS (" + INTERACTION_GRAPH_SQL + """),
v AS (SELECT user_a AS id FROM g UNION SELECT user_b FROM g),
n AS (SELECT count(*)::DOUBLE AS n FROM v),
tw AS (SELECT user_a, sum(weight)::DOUBLE AS t FROM g GROUP BY user_a),
l AS (SELECT g.user_a AS src, g.user_b AS dst, g.weight / tw.t AS w FROM g JOIN tw ON tw.user_a = g.user_a),
""" + _pagerank_rounds("l", "v") + "\nSELECT id AS user_id, r AS pagerank FROM r5"

COMPOSITE_INFLUENCE_SQL = ("WITH " + DIRECTED_PAGERANK + ",\n" + USER_METRICS + ",\n" + PAIRS
                           + ",\nae AS (" + AUTHOR_ENGAGEMENT_SCORES_SQL + """),
dc AS (SELECT deg.id, CASE WHEN (SELECT count(*) FROM vv) = 1 THEN 1.0 ELSE deg.d / ((SELECT count(*) FROM vv) - 1)::DOUBLE END AS c FROM deg),
t AS (SELECT u.user_id, coalesce(r5.r, 0) AS p, coalesce(ae.engagement_score, 0)::DOUBLE AS e, coalesce(dc.c, 0) AS c,
             coalesce(um.recency_score, 0) AS r
      FROM users u LEFT JOIN r5 ON r5.id = u.user_id LEFT JOIN ae ON ae.user_id = u.user_id
      LEFT JOIN dc ON dc.id = u.user_id LEFT JOIN um ON um.user_id = u.user_id),
mx AS (SELECT max(p) AS mp, max(e) AS me, max(c) AS mc, max(r) AS mr FROM t)
SELECT user_id, (CASE WHEN mp > 0 THEN 0.4 * (p / mp) ELSE 0 END) + (CASE WHEN me > 0 THEN 0.3 * (e / me) ELSE 0 END)
              + (CASE WHEN mc > 0 THEN 0.2 * (c / mc) ELSE 0 END) + (CASE WHEN mr > 0 THEN 0.1 * (r / mr) ELSE 0 END) AS score
FROM t, mx""")

TOP_COMPOSITE_INFLUENCERS_SQL = "WITH ci AS (" + COMPOSITE_INFLUENCE_SQL + """)
SELECT ci.user_id, u.name, u.username, ci.score FROM ci LEFT JOIN users u ON u.user_id = ci.user_id
ORDER BY ci.score DESC, ci.user_id LIMIT 10"""

RANKED_FEED_SQL = "WITH " + EDGES + ",\npe AS (" + POST_ENGAGEMENT_SCORES_SQL + f"""),
f AS (SELECT user_a AS u, user_b AS x, count(*) AS weight FROM e WHERE user_a <> user_b GROUP BY 1, 2),
s AS (SELECT f.u AS user_id, p.post_id, p.user_id AS author_id, p.created_at,
             (f.weight * pe.engagement_score) * exp(-ln(2) * ((epoch({AS_OF}) - epoch(p.created_at)) / 86400.0) / 7.0) AS score
      FROM f JOIN posts p ON p.user_id = f.x JOIN pe ON pe.post_id = p.post_id
      WHERE p.created_at IS NOT NULL AND p.created_at <= {AS_OF})
SELECT user_id, post_id, author_id, created_at, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, created_at DESC, post_id) AS rn FROM s)
WHERE rn <= 20"""

SCORE_TREND_SQL = """WITH d AS (SELECT user_id, CAST(recorded_at AS DATE) AS day, max(pagerank_score) AS peak,
                  arg_min(recorded_at, (-pagerank_score, recorded_at)) AS peak_ts, avg(pagerank_score) AS avg
           FROM score_snapshots WHERE pagerank_score IS NOT NULL AND recorded_at IS NOT NULL GROUP BY 1, 2)
SELECT user_id, day, peak, peak_ts, avg,
       CASE WHEN lag(avg) OVER w IS NULL OR lag(avg) OVER w = 0 THEN NULL
            ELSE 100.0 * (avg - lag(avg) OVER w) / lag(avg) OVER w END AS change_pct
FROM d WINDOW w AS (PARTITION BY user_id ORDER BY day)"""

CTR = """count(*) FILTER (WHERE interaction_type = 'impression') AS impressions,
       count(*) FILTER (WHERE interaction_type = 'click') AS clicks"""

CTR_PCT = """CASE WHEN impressions > 0 THEN round(clicks * 100.0 / impressions, 2)::DOUBLE ELSE 0.0 END AS ctr_percentage"""

AB_CTR_REPORT_SQL = f"""WITH c AS (SELECT experiment_variant, {CTR} FROM engagements GROUP BY experiment_variant)
SELECT experiment_variant, impressions, clicks, {CTR_PCT} FROM c ORDER BY ctr_percentage DESC"""

AB_CTR_DAILY_SQL = f"""WITH c AS (SELECT CAST(timestamp AS DATE) AS day, experiment_variant, {CTR}
           FROM engagements WHERE timestamp IS NOT NULL GROUP BY 1, 2)
SELECT day, experiment_variant, impressions, clicks, {CTR_PCT} FROM c"""

AB_ASSIGNMENT_AUDIT_SQL = """SELECT experiment_variant,
       CASE WHEN user_id IS NULL THEN NULL WHEN user_id % 2 = 0 THEN 'control' ELSE 'treatment' END AS expected_variant,
       count(*) AS engagements, count(DISTINCT user_id) AS users
FROM engagements GROUP BY 1, 2"""

TOP_INFLUENCERS_SQL = """SELECT user_id, name, username, pagerank_score FROM user_state
ORDER BY pagerank_score DESC NULLS LAST, user_id LIMIT 10"""

USER_RECOMMENDATIONS_SQL = """SELECT user_id, experiment_variant, recommended_user_id, name, username, score FROM (
  SELECT r.user_id, CASE WHEN r.user_id % 2 = 0 THEN 'control' ELSE 'treatment' END AS experiment_variant,
         r.recommended_user_id, s.name, s.username, r.score,
         row_number() OVER (PARTITION BY r.user_id ORDER BY r.score DESC, r.recommended_user_id) AS rn
  FROM rec_state r JOIN user_state s ON s.user_id = r.recommended_user_id)
WHERE rn <= 10"""

INFLUENCER_LEADERBOARD_SQL = "WITH t AS (" + TOP_INFLUENCERS_SQL + """)
SELECT CAST(row_number() OVER (ORDER BY pagerank_score DESC NULLS LAST, user_id) AS INTEGER) AS position, user_id,
       CASE WHEN name IS NULL OR name = '' THEN 'User ' || user_id ELSE name END AS display_name,
       CASE WHEN username IS NULL OR username = '' THEN '@user' || user_id ELSE '@' || username END AS handle,
       upper(substr(CASE WHEN name IS NULL OR name = '' THEN 'U' || user_id ELSE name END, 1, 2)) AS initials,
       pagerank_score AS score,
       CASE WHEN max(pagerank_score) OVER () > 0 THEN 100.0 * pagerank_score / max(pagerank_score) OVER () ELSE 0.0 END AS pct_of_max
FROM t"""

JACCARD_BASE = "WITH " + EDGES + ",\n" + PAIRS + """,
cn AS (SELECT a.dst AS u, b.dst AS v, count(*) AS c FROM nb a JOIN nb b ON a.src = b.src AND a.dst <> b.dst GROUP BY 1, 2),
js AS (SELECT cn.u, cn.v, cn.c / (du.d + dv.d - cn.c)::DOUBLE AS jaccard FROM cn
       JOIN deg du ON du.id = cn.u JOIN deg dv ON dv.id = cn.v
       WHERE NOT EXISTS (SELECT 1 FROM nb WHERE nb.src = cn.u AND nb.dst = cn.v))"""

JACCARD_RECOMMENDATIONS_SQL = JACCARD_BASE + """
SELECT u AS user_id, v AS recommended_user_id, jaccard FROM (
  SELECT *, row_number() OVER (PARTITION BY u ORDER BY jaccard DESC, v) AS rn FROM js) WHERE rn <= 10"""

JACCARD_PADDED_RECOMMENDATIONS_SQL = JACCARD_BASE + """,
allc AS (SELECT a.id AS u, b.id AS v, coalesce(js.jaccard, 0.0) AS jaccard
         FROM deg a JOIN deg b ON a.id <> b.id AND a.d + b.d > 0
         LEFT JOIN js ON js.u = a.id AND js.v = b.id
         WHERE NOT EXISTS (SELECT 1 FROM nb WHERE nb.src = a.id AND nb.dst = b.id))
SELECT u AS user_id, v AS recommended_user_id, jaccard FROM (
  SELECT *, row_number() OVER (PARTITION BY u ORDER BY jaccard DESC, v) AS rn FROM allc) WHERE rn <= 10"""


CHANGED_USERS_SQL = """SELECT DISTINCT id AS user_id FROM (
  SELECT user_a AS id FROM edge_events WHERE user_a IS NOT NULL AND user_b IS NOT NULL
  UNION ALL SELECT user_b FROM edge_events WHERE user_a IS NOT NULL AND user_b IS NOT NULL)"""

LIVE_EVENTS = """ev AS (SELECT DISTINCT event_id, user_a, user_b FROM edge_events WHERE user_a IS NOT NULL AND user_b IS NOT NULL)"""

EDGE_INGEST_STREAM_SQL = "WITH " + LIVE_EVENTS + """
SELECT user_a, user_b FROM connections UNION ALL SELECT user_a, user_b FROM ev"""

LIVE_DEGREES_STREAM_SQL = "WITH " + LIVE_EVENTS + """,
e AS (SELECT user_a, user_b FROM connections WHERE user_a IS NOT NULL AND user_b IS NOT NULL
      UNION ALL SELECT user_a, user_b FROM ev)
SELECT id AS user_id, sum(o)::BIGINT AS out_degree, sum(i)::BIGINT AS in_degree, (sum(o) + sum(i))::BIGINT AS total_connections
FROM (SELECT user_a AS id, 1 AS o, 0 AS i FROM e UNION ALL SELECT user_b, 0, 1 FROM e) GROUP BY id"""

LIVE_INFLUENCE_STREAM_SQL = "WITH " + LIVE_EVENTS + """,
b AS (SELECT user_b AS user_id, count(*) AS n FROM ev GROUP BY user_b)
SELECT s.user_id, s.name, s.username, s.pagerank_score + 0.02 * coalesce(b.n, 0) AS pagerank_score
FROM user_state s LEFT JOIN b ON b.user_id = s.user_id"""

LIVE_CTR_STREAM_SQL = f"""WITH d AS (SELECT DISTINCT ON (id) * FROM engagements),
c AS (SELECT experiment_variant, {CTR} FROM d GROUP BY experiment_variant)
SELECT experiment_variant, impressions, clicks, {CTR_PCT} FROM c"""

SPLIT = """sp AS (SELECT user_a, user_b,
         CASE WHEN ('0x' || substr(md5('42:' || user_a || ':' || user_b), 1, 8))::UBIGINT % 100 >= 80
              THEN 'test' ELSE 'train' END AS split FROM e),
tr AS (SELECT user_a, user_b FROM sp WHERE split = 'train'),
te AS (SELECT user_a, user_b FROM sp WHERE split = 'test')"""

TRAIN_PAGERANK = """tv AS (SELECT user_a AS id FROM tr UNION SELECT user_b FROM tr),
n AS (SELECT count(*)::DOUBLE AS n FROM tv),
tod AS (SELECT user_a AS id, count(*)::DOUBLE AS o FROM tr GROUP BY user_a),
tl AS (SELECT tr.user_a AS src, tr.user_b AS dst, 1.0 / tod.o AS w FROM tr JOIN tod ON tr.user_a = tod.id),
""" + _pagerank_rounds("tl", "tv", prefix="t")

HOLDOUT_USERS = ("WITH " + EDGES + ",\n" + SPLIT + ",\n" + TRAIN_PAGERANK + ",\n" + USER_METRICS + ",\n" + WEIGHTS
                 + ",\n" + _recommendations("tr", "t5") + """,
pred AS (SELECT user_id, recommended_user_id FROM (
   SELECT *, rank() OVER (PARTITION BY user_id ORDER BY recommendation_score DESC) AS rk FROM recs) WHERE rk <= 10),
truth AS (SELECT DISTINCT user_a AS user_id, user_b AS recommended_user_id FROM te),
tn AS (SELECT user_id, count(*) AS n FROM truth GROUP BY user_id),
h AS (SELECT p.user_id, count(*) AS hits FROM pred p JOIN truth t USING (user_id, recommended_user_id) GROUP BY p.user_id),
hm AS (SELECT pu.user_id, CASE WHEN pu.user_id % 2 = 0 THEN 'control' ELSE 'treatment' END AS experiment_variant,
              coalesce(h.hits, 0)::BIGINT AS hits, coalesce(h.hits, 0) / 10.0 AS precision, coalesce(h.hits, 0) / tn.n AS recall
       FROM (SELECT DISTINCT user_id FROM pred) pu JOIN tn ON tn.user_id = pu.user_id LEFT JOIN h ON h.user_id = pu.user_id)""")

HOLDOUT_USER_METRICS_SQL = HOLDOUT_USERS + "\nSELECT * FROM hm"

HOLDOUT_EVALUATION_JOB_SQL = HOLDOUT_USERS + """
SELECT experiment_variant, 10 AS k, avg(precision) AS precision_at_k, avg(recall) AS recall FROM hm GROUP BY 1"""

SERVED_RECS_EVALUATION_SQL = """WITH pred AS (SELECT user_id, recommended_user_id FROM (
   SELECT *, rank() OVER (PARTITION BY user_id ORDER BY score DESC) AS rk FROM rec_state) WHERE rk <= 10),
truth AS (SELECT DISTINCT user_a AS user_id, user_b AS recommended_user_id FROM edge_events
          WHERE user_a IS NOT NULL AND user_b IS NOT NULL AND user_a <> user_b),
tn AS (SELECT user_id, count(*) AS n FROM truth GROUP BY user_id),
h AS (SELECT p.user_id, count(*) AS hits FROM pred p JOIN truth t USING (user_id, recommended_user_id) GROUP BY p.user_id),
hm AS (SELECT pu.user_id, coalesce(h.hits, 0) / 10.0 AS precision, coalesce(h.hits, 0) / tn.n AS recall
       FROM (SELECT DISTINCT user_id FROM pred) pu JOIN tn ON tn.user_id = pu.user_id LEFT JOIN h ON h.user_id = pu.user_id)
SELECT CASE WHEN user_id % 2 = 0 THEN 'control' ELSE 'treatment' END AS experiment_variant, 10 AS k,
       avg(precision) AS precision_at_k, avg(recall) AS recall FROM hm GROUP BY 1"""

AB_LIFT_TEST_SQL = """WITH v AS (
   SELECT experiment_variant AS arm, user_id, count(*) FILTER (interaction_type = 'impression') AS x,
          count(*) FILTER (interaction_type = 'click') AS y
   FROM engagements WHERE experiment_variant IN ('control', 'treatment') AND user_id IS NOT NULL
   AND interaction_type IN ('impression', 'click') GROUP BY 1, 2),
r AS (SELECT arm, count(*) AS n, sum(x) AS sx, sum(y) / nullif(sum(x), 0) AS r FROM v GROUP BY arm),
s AS (SELECT arm, r, n / nullif(n - 1, 0) * sum((y - r * x) ^ 2) / nullif(sx, 0) ^ 2 AS var FROM v JOIN r USING (arm) GROUP BY arm, r, n, sx),
b AS (SELECT max(r) FILTER (arm = 'control') AS c, max(r) FILTER (arm = 'treatment') AS t,
             max(var) FILTER (arm = 'control') AS vc, max(var) FILTER (arm = 'treatment') AS vt FROM s)
SELECT c AS control_ctr, t AS treatment_ctr, t - c AS difference, 100 * (t - c) / nullif(c, 0) AS lift_pct,
       t - c - 1.96 * sqrt(vc + vt) AS ci_low, t - c + 1.96 * sqrt(vc + vt) AS ci_high FROM b"""

FOLLOW_THROUGH_JOB_SQL = """WITH p AS (
   SELECT user_id, recommended_user_id, count(*) FILTER (interaction_type = 'impression') AS impressions,
          count(*) FILTER (interaction_type = 'click') AS clicks, min(timestamp) AS first_shown_at
   FROM engagements WHERE interaction_type IN ('impression', 'click') AND user_id IS NOT NULL
   AND recommended_user_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1, 2)
SELECT user_id, recommended_user_id, CASE WHEN user_id % 2 = 0 THEN 'control' ELSE 'treatment' END AS experiment_variant,
       impressions, clicks, first_shown_at, (SELECT min(ts) FROM edge_events e WHERE e.user_a = p.user_id
       AND e.user_b = p.recommended_user_id AND e.ts >= p.first_shown_at) AS followed_at FROM p"""

TRENDING_POSTS_STREAM_SQL = """WITH e AS (
   SELECT i.created_at::DATE AS day, i.post_id, p.user_id AS author_id,
          sum(CASE lower(trim(i.type)) WHEN 'like' THEN 1 WHEN 'comment' THEN 2 WHEN 'share' THEN 3 ELSE 0 END)::BIGINT AS engagement
   FROM interactions i JOIN posts p USING (post_id) WHERE i.created_at IS NOT NULL GROUP BY 1, 2, 3)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY engagement DESC, post_id)::INT AS position, post_id, author_id, engagement
FROM e WHERE engagement > 0 QUALIFY position <= 10"""

REFERENCE_SQL = {
    name[:-4].lower(): value for name, value in dict(globals()).items()
    if name.endswith("_SQL") and isinstance(value, str)
}
