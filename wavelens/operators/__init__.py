"""DataFrame operators: codebook resolution, harmonisation, design and estimation,
reshaping, chart series and data-quality checks."""
