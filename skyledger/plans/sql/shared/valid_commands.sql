-- Every command that breaks no rule, once.
SELECT DISTINCT * FROM command_queue ANTI JOIN check_rows USING (seq)
