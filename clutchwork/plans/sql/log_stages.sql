-- uses: parsed_log
SELECT seq, nest, chick_status, stage FROM parsed_log
