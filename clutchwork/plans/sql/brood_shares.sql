-- uses: assessed_broods
SELECT nest, max_chicks, max_fledged, proportion FROM assessed_broods
