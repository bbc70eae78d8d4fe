WITH RECURSIVE holders AS (
    SELECT DISTINCT lower(guid) AS guid, student_id FROM identity_map WHERE guid IS NOT NULL AND student_id IS NOT NULL),
reach (student_id, other) AS (
    SELECT student_id, student_id FROM holders
    UNION
    SELECT r.student_id, b.student_id FROM reach r JOIN holders a ON a.student_id = r.other JOIN holders b USING (guid))
SELECT r.student_id, min(other) AS cluster_id, count(DISTINCT other) AS cluster_students,
    count(DISTINCT guid) AS cluster_passes
FROM reach r
JOIN holders h ON h.student_id = r.other
GROUP BY r.student_id
