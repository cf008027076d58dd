SELECT * FROM corporate_actions
WHERE ex_date IS NOT NULL AND amount > 0 AND action_type IN ('split', 'dividend')
QUALIFY row_number() OVER (PARTITION BY ticker, ex_date, action_type ORDER BY action_id DESC) = 1
