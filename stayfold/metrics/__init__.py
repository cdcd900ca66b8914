"""The governed metric layer: one definition per metric, and the views built on them."""
