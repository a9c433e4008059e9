SELECT study_id FROM {{conversion_ledger}} WHERE status = 'converted'
