"""DataFrame-to-DataFrame operators of the VAT return; none triggers an action."""
