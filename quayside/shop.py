"""Domain constants for the shop."""

CREATE = "create_order"
CANCEL = "cancel_order"

# Allowed values for each enum column.
ACTIONS = (CREATE, CANCEL)
GENDERS = ("male", "female")
SELLER_STATUSES = ("basic", "premium")

# Maps each parallel array in a packed order to its source order line column.
ORDER_ARRAYS = {"product_ids": "product_id", "product_quant": "product_quant"}
