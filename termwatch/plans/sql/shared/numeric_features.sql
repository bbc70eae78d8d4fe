-- uses: academic_measures, presence_measures, admission_measures
-- A row of nulls in each family lists its features even if it keeps no observation.
SELECT 'attestation' AS family, *
FROM (
    SELECT target_id, COLUMNS(* EXCLUDE (target_id))::DOUBLE FROM academic_measures
    UNION ALL BY NAME SELECT NULL AS target_id)
UNPIVOT INCLUDE NULLS (amount FOR feature IN (COLUMNS(* EXCLUDE (target_id))))
UNION ALL
SELECT 'movement' AS family, *
FROM (
    SELECT target_id, COLUMNS(* EXCLUDE (target_id, most_visited))::DOUBLE FROM presence_measures
    UNION ALL BY NAME SELECT NULL AS target_id)
UNPIVOT INCLUDE NULLS (amount FOR feature IN (COLUMNS(* EXCLUDE (target_id))))
UNION ALL
SELECT 'static' AS family, *
FROM (
    SELECT target_id, COLUMNS(* EXCLUDE (target_id, country, enrolled, subjects, spec_name))::DOUBLE FROM admission_measures
    UNION ALL BY NAME SELECT NULL AS target_id)
UNPIVOT INCLUDE NULLS (amount FOR feature IN (COLUMNS(* EXCLUDE (target_id))))
