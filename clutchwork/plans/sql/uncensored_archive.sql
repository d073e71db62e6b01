SELECT * FROM exposure_archive QUALIFY bool_or(s::BIGINT + p + a + w + f + u = 1) OVER (PARTITION BY stage, nest)
