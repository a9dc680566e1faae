-- Findings from the including statement's table `judged`, in which a null problem is a pass.
SELECT area, checklist, record_id,
    if(problem IS NULL, 'PASS', 'FAIL') AS status, coalesce(problem, 'PASS') AS message
FROM judged
