-- uses: attestation_features
SELECT target_id, cohort, spec_code, edu_year, gpa, count(*) OVER alike AS peers, avg(gpa) OVER alike AS peer_gpa,
    rank() OVER (alike ORDER BY gpa DESC) AS gpa_rank, percent_rank() OVER (alike ORDER BY gpa) AS share_below
FROM attestation_features
WINDOW alike AS (PARTITION BY cohort, spec_code, edu_year)
