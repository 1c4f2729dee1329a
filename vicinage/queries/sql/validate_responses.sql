WITH $answers
SELECT response_id, field, reason FROM faults
