SELECT * EXCLUDE (doc, source) FROM unfit_texts WHERE source = 'stored'
