"""Statistical metadata: dataflows, their dimensions and their code lists."""
