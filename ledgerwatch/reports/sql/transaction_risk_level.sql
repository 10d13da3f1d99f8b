SELECT txn_id, amount,
       if(amount > 1000000, 'HIGH', if(amount > 100000, 'MEDIUM', 'LOW')) AS risk_level
FROM transfers
