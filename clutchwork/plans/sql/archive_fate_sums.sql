SELECT seq, stage, nest, s::BIGINT + p + a + w + f + u AS fate_sum FROM exposure_archive
