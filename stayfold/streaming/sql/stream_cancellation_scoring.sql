SELECT * FROM cancellation_risk_answers
