-- uses: parsed_log
SELECT seq, nest, technique FROM parsed_log
