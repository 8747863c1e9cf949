"""chairside: booking, CRM and loyalty analytics for appointment businesses on Apache Spark.

Every job is a DataFrame -> DataFrame function over whole tables (or streams) of
bookings, customers, staff, services, slots, reviews, gift cards and the ordered
change tables that record what the booking application was asked to do.
"""

__version__ = "0.1.0"
