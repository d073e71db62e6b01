-- uses: assessed_broods
SELECT nest, max_chicks, max_fledged, prop_flag FROM assessed_broods
