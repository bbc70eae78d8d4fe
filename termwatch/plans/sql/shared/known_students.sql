-- uses: resolved_swipes
SELECT 'attestation' AS family, student_id FROM assessments
UNION SELECT 'movement', student_id FROM resolved_swipes
UNION SELECT 'static', student_id FROM admissions
