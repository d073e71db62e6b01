-- uses: fate_audit
SELECT * FROM fate_audit WHERE last_fate = 0
