SELECT * FROM dated_figures WHERE source = 'stored' AND frequency = 'quarterly'
