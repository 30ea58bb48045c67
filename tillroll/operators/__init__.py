"""DataFrame -> DataFrame operators for invoice lines, sales and customers."""
